"""A short list of columns that predict nearly as well as all of them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators import models as ML
from tabprep.operators.encode import Encoder, stage_vectors
from tabprep.operators.importance import permutation_importance
from tabprep.operators.linear_parts import slot_owners
from tabprep.plans.modeling import KEEP, prepare_split
from tabprep.plans.workflow import save_bundle
from tabprep.sources.io import new_folder, write_table

LONGEST = 20
#: The list ends where longer ones gain no more AUC than this, on a third of the training part that the trials don't know.
TOLERANCE = 0.005


def useful_columns(train: DataFrame, encoder: Encoder, longest: int = LONGEST) -> list[str]:
    """The columns that a model of encoded rows relies on most, best first. None has the same value in all rows.

    The model is penalised a little: columns that tell the same share their weight, instead of cancelling each other out.
    """
    columns = [*encoder.numeric, *(b.column for b in encoder.blocks)]
    ends = train.select(Summarizer.metrics("min", "max").summary(F.col("features")).alias("s")).select("s.min", "s.max").first()
    varying = {columns[k] for k in slot_owners(encoder, columns)[ends["max"].toArray() > ends["min"].toArray()]}
    model = ML.estimator("logistic").setRegParam(0.01).fit(train)
    drops = permutation_importance(train, encoder, model.coefficients.toArray(), float(model.intercept), columns)
    # at most as many rows as the list is long
    return [r.column_name for r in drops.where(F.col("column_name").isin(varying)).orderBy(F.desc("auc_drop"), "column_name").limit(longest).collect()]


def slots_of(columns: list[str], encoder: Encoder) -> list[int]:
    """The places of these columns' features in a vector."""
    every = [*encoder.numeric, *(b.column for b in encoder.blocks)]
    return np.flatnonzero(np.isin(slot_owners(encoder, every), [every.index(c) for c in columns])).tolist()


def slicer(slots: list[int]) -> VectorSlicer:
    return VectorSlicer(inputCol="features", outputCol="chosen", indices=slots)


def model_on(columns: list[str], train: DataFrame, encoder: Encoder, kept: list[int] | None = None) -> PipelineModel:
    """The logistic model that sees only the features of these columns. It takes vectors like those of ``train``.

    These are whole, or have only the slots in ``kept``.
    """
    slots = slots_of(columns, encoder)
    chosen = slicer(slots if kept is None else np.searchsorted(kept, slots).tolist())
    return PipelineModel(stages=[chosen, ML.estimator("logistic", features="chosen").fit(chosen.transform(train))])


def short_column_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 20 columns, the most useful first, with the validation AUC of a model that knows the list so far.

    Only the training part decides on the list. The model on all of it is saved with its cleaning and encoder, and the AUC of
    the model on every column is written beside it.
    """
    p = prepare_split(spark, tables_dir)
    columns = useful_columns(p.train, p.encoder)
    area = ML.evaluator("logistic").evaluate

    # dozens of fits follow: they read vectors that have no more than the slots of the listed columns
    slots = slots_of(columns, p.encoder)

    def narrow(rows: DataFrame) -> DataFrame:
        few = slicer(slots).transform(rows).select(*KEEP, F.col("chosen").alias("features")) if slots else rows
        return stage_vectors(few, "short_list", "trials")

    folds = ML.with_folds(p.train, 3)
    known, unseen, validation = map(narrow, (folds.where("fold <> 0"), folds.where("fold = 0"), p.validation))
    train = known.select(*KEEP, "features").union(unseen.select(*KEEP, "features"))

    # the fits don't depend on each other: their Spark jobs run side by side
    with ThreadPoolExecutor(max_workers=4) as pool:
        lengths = range(1, len(columns) + 1)
        trials = list(pool.map(lambda k: area(model_on(columns[:k], known, p.encoder, slots).transform(unseen)), lengths))
        length = next((k for k, a in zip(lengths, trials, strict=True) if a >= max(trials) - TOLERANCE), len(columns))
        models = list(pool.map(lambda k: model_on(columns[:k], train, p.encoder, slots), lengths[:length]))
        aucs = list(pool.map(lambda m: float(area(m.transform(validation))), models))
    if models:
        save_bundle(spark, new_folder(spark, "short_list", "bundles"), p.cleaning, p.encoder, PipelineModel(stages=[slicer(slots_of(columns[:length], p.encoder)), models[-1].stages[1]]))
    whole = float(area(ML.fit("logistic", p.train).transform(p.validation)))
    write_table(spark.createDataFrame([(len(aucs), aucs[-1] if aucs else None, whole)], "columns int, auc double, auc_all double"), new_folder(spark, "short_list", "metrics"))
    numeric = set(p.encoder.numeric)
    rows = [(k, c, "numeric" if c in numeric else "categorical", auc) for k, (c, auc) in enumerate(zip(columns, aucs, strict=False), 1)]
    return spark.createDataFrame(rows, "rank int, column_name string, role string, auc double")
