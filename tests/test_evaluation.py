"""Recalibration and the paired test of two models, against plain computations on the same pairs."""

from __future__ import annotations

import math
import random
from statistics import mean, variance

import pytest
from tabprep.operators import metrics as M
from tabprep.plans import evaluation


def plain_isotonic(points: dict[float, list[int]]) -> dict[float, float]:
    """Of all runs of scores that end at or after a score, the least mean; of these over all starts, the greatest."""
    scores = sorted(points)
    sums = [0]
    for s in scores:
        sums.append(sums[-1] + sum(points[s]))
    sizes = [0]
    for s in scores:
        sizes.append(sizes[-1] + len(points[s]))
    rate = lambda a, b: (sums[b] - sums[a]) / (sizes[b] - sizes[a])
    n = len(scores)
    return {s: max(min(rate(a, b) for b in range(i + 1, n + 1)) for a in range(i + 1)) for i, s in enumerate(scores)}


@pytest.mark.parametrize("ranges", [1, 7, 200])
def test_isotonic_rates_match_the_definition(spark, ranges):
    r = random.Random(ranges)
    pairs = [(m, round(r.random() ** 3, 2), int(r.random() < 0.3 + 0.4 * r.random())) for m in ("a", "b") for _ in range(300)] + [("one", 0.5, 1)]
    hist = M.score_histogram(spark.createDataFrame(pairs, "model_name string, p1 double, label int"), ["model_name"])
    got = {(x.model_name, x.p1): (x.pairs, x.calibrated) for x in M.isotonic_rates(hist, "model_name", ranges=ranges).collect()}
    for m in ("a", "b", "one"):
        points: dict[float, list[int]] = {}
        for model, p, label in pairs:
            if model == m:
                points.setdefault(p, []).append(label)
        for p, rate in plain_isotonic(points).items():
            assert got.pop((m, p)) == (len(points[p]), pytest.approx(rate))
    assert not got


def test_recalibrated_scores_keep_their_order_and_mean(spark, sf01):
    table = evaluation.recalibrate_scores(spark, sf01).toPandas().sort_values(["model_name", "p1"])
    card = {r.model_name: r for r in evaluation.model_scorecard(spark, sf01).collect()}
    for model, rows in table.groupby("model_name"):
        assert rows["calibrated"].is_monotonic_increasing and rows["calibrated"].between(0, 1).all()
        assert (rows["calibrated"] * rows["pairs"]).sum() == pytest.approx(card[model].positives)


def test_paired_test_matches_all_pairs(spark):
    r = random.Random(1)
    rows = [(m, r.randint(0, 1), r.randint(0, 9) / 9, r.randint(0, 9) / 9) for m in "ab" for _ in range(60)] + [("few", 1, 0.1, 0.2), ("few", 0, 0.1, 0.1), ("none", 1, 0.5, 0.5)]
    got = {x.model_name: x for x in M.paired_auc_test(spark.createDataFrame(rows, "model_name string, label int, champion double, rival double")).collect()}
    right = lambda high, low: (high > low) + (high == low) / 2
    for m in "ab":
        own = [x for x in rows if x[0] == m]
        pos, neg = ([x for x in own if x[1] == k] for k in (1, 0))
        v = [[mean(right(p[side], n[side]) for n in neg) for p in pos] for side in (2, 3)]
        w = [[mean(right(p[side], n[side]) for p in pos) for n in neg] for side in (2, 3)]
        error = math.sqrt(variance([b - a for a, b in zip(*v)]) / len(pos) + variance([b - a for a, b in zip(*w)]) / len(neg))
        x = got[m]
        assert (x.quotes, x.champion_auc, x.challenger_auc, x.std_error, x.z) == (60, *map(pytest.approx, (mean(v[0]), mean(v[1]), error, (mean(v[1]) - mean(v[0])) / error)))
    assert (got["few"].champion_auc, got["few"].challenger_auc, got["few"].std_error) == (0.5, 1.0, None)
    assert (got["none"].quotes, got["none"].champion_auc, got["none"].z) == (1, None, None)
