"""The whole template: raw training and scoring files to evaluated predictions.

``classify_files`` takes any labelled file and its unlabelled twin, ``run_classification``
files of the quote layout. Out come predictions, validation metrics, a saved bundle (fitted
cleaning, encoder and model) and a predictions folder. ``export_predictions`` and
the streaming scorer reuse a saved bundle instead of refitting.
"""

from __future__ import annotations

import hashlib
import os
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.functions.columns import q
from tabprep.functions.roles import NUMERIC_TYPES, STD_ID, STD_IGNORED, STD_LABEL
from tabprep.operators import encode as E
from tabprep.operators import metrics as M
from tabprep.operators import models as ML
from tabprep.operators.clean import CleaningModel
from tabprep.plans.cleaning import fit_training_cleaning, load_quotes, loaded_scoring, standardised
from tabprep.plans.modeling import SPLIT_SEED, encoded, prepare_split, split, tournament
from tabprep.sources.io import (
    file_state,
    list_folders,
    load_data,
    new_folder,
    one_schema,
    path_exists,
    read_marker,
    stage,
    table_path,
    work_root,
    write_marker,
    write_predictions,
    write_table,
)

COMPLETE = "_COMPLETE"


@dataclass
class Bundle:
    """A fitted cleaning, encoder and classifier, as saved together."""

    cleaning: CleaningModel
    encoder: E.Encoder
    model: PipelineModel
    path: str

    def score(self, loaded_scoring: DataFrame) -> DataFrame:
        """(id, prediction, p1) for a loaded scoring table; each row is scored on its own."""
        return ML.score(self.model, self.encoder.transform_filled(self.cleaning.transform_numbers(loaded_scoring)), [STD_ID])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Bundle":
        return cls(
            CleaningModel.load(spark, f"{path}/cleaning"),
            E.Encoder.load(spark, f"{path}/encoder"),
            PipelineModel.load(f"{path}/model"),
            path,
        )


@dataclass
class ClassificationRun:
    predictions: DataFrame
    validation: DataFrame
    bundle_path: str
    predictions_path: str


def bundle_home(spark: SparkSession, train_path: str, settings: "Settings", *columns: str) -> str:
    """Where bundles for these inputs and settings are saved, one complete folder per run. New content at a path has a new home."""
    digest = hashlib.sha1(f"{file_state(spark, train_path)}|{settings}|{columns}".encode()).hexdigest()[:16]
    return os.path.join(work_root(spark), "tabprep", "bundles", digest)


def latest_bundle(spark: SparkSession, home: str) -> str | None:
    """The most recently completed bundle under ``home``, if any."""
    done = []
    for folder in list_folders(spark, home):
        marker = f"{folder}/{COMPLETE}"
        if path_exists(spark, marker):
            done.append((float(read_marker(spark, marker) or 0), folder))
    return max(done)[1] if done else None


@dataclass(frozen=True)
class Settings:
    """How a classification runs. The last three depart from the usual cleaning."""

    family: str = "logistic"
    tuned: bool = False
    split_seed: int = SPLIT_SEED
    sample_seed: int = 42
    model_seed: int = ML.MODEL_SEED
    keep_flat_columns: bool = False  # leave columns whose quartiles are equal uncapped
    id_as_feature: bool = False
    unseen_to_mode: bool = False  # send every level that training lacks to the training mode, instead of pairing new with old


def classify(loaded: DataFrame, scoring: DataFrame, settings: Settings, home: str, ignored: tuple[str, ...] = STD_IGNORED) -> ClassificationRun:
    """Fit on the training part of a loaded labelled table, evaluate on the rest, and score its unlabelled twin.

    The fitted cleaning, encoder and model are saved together in a new folder under ``home``.
    """
    spark = loaded.sparkSession
    if settings.id_as_feature:
        loaded, scoring = (df.withColumn("id_number", F.col(STD_ID).cast("double")) for df in (loaded, scoring))
    train, validation = split(loaded, settings.split_seed)
    cleaning = fit_training_cleaning(train, settings.sample_seed, ignored)
    if settings.keep_flat_columns:
        cleaning.fences = {c: (None, None) if lo == hi else (lo, hi) for c, (lo, hi) in cleaning.fences.items()}
    if not settings.unseen_to_mode:
        cleaning = cleaning.aligned_to(scoring)
    enc = E.encoder_after(cleaning)
    rows = E.stage_vectors(encoded(cleaning, enc, train), "encoded", "classify_train")
    fitted = ML.tune(settings.family, rows, seed=settings.model_seed)[0] if settings.tuned else ML.fit(settings.family, rows, settings.model_seed)

    path = f"{home}/{time.strftime('%Y%m%dT%H%M%S')}-{os.urandom(4).hex()}"
    save_bundle(spark, path, cleaning, enc, PipelineModel(stages=[fitted]))
    bundle = Bundle.load(spark, path)

    val_scores = bundle.score(validation.drop(STD_LABEL)).join(validation.select(STD_ID, STD_LABEL), STD_ID)
    hist = M.score_histogram(val_scores.withColumn("model", F.lit(settings.family)), ["model"], label=STD_LABEL)
    metrics = M.confusion_rates(hist, ["model"]).join(M.auc_from_histogram(hist, ["model"]), "model")
    metrics_path = write_table(metrics, new_folder(spark, "validation_metrics"))
    spark.read.parquet(metrics_path).show(truncate=False)

    scored_path = write_table(bundle.score(scoring), new_folder(spark, "classify_scores"))
    predictions = spark.read.parquet(scored_path)
    csv_path = write_predictions(predictions, new_folder(spark, "predictions"))
    return ClassificationRun(predictions, spark.read.parquet(metrics_path), path, csv_path)


def save_bundle(spark: SparkSession, path: str, cleaning: CleaningModel, encoder: E.Encoder, model: PipelineModel) -> None:
    """Saves all three; the marker that comes last tells readers that nothing is missing."""
    cleaning.save(f"{path}/cleaning")
    encoder.save(f"{path}/encoder")
    model.save(f"{path}/model")
    write_marker(spark, f"{path}/{COMPLETE}", str(time.time()))


def run_classification(spark: SparkSession, train_path: str, score_path: str, family: str = "logistic", **settings) -> ClassificationRun:
    """``classify`` on files of the quote layout. ``settings`` are those of ``Settings``."""
    chosen = Settings(family, **settings)
    valid, quarantine = load_quotes(spark, train_path, labelled=True)
    write_table(quarantine, new_folder(spark, "quarantine", "classify"))
    scoring, unusable = load_quotes(spark, score_path, labelled=False)
    write_table(unusable, new_folder(spark, "quarantine", "classify_score"))
    loaded, scoring = stage(valid, "loaded", "classify_train"), stage(scoring, "loaded", "classify_score")
    return classify(loaded, scoring, chosen, bundle_home(spark, train_path, chosen))


class MissingColumns(ValueError):
    """A named column is not in a file."""


def _features(df: DataFrame, types: dict[str, T.DataType], id_col: str, label_col: str, ignored: Sequence[str]) -> DataFrame:
    """The table with one type for each column of both files, as features know them: text, int, bigint or double."""
    out = []
    for c in df.columns:
        kind = types[c]
        if c not in (id_col, label_col, *ignored) and isinstance(kind, T.BooleanType):
            kind = T.StringType()
        elif c not in (id_col, *ignored) and isinstance(kind, T.NumericType) and not isinstance(kind, NUMERIC_TYPES):
            kind = T.DoubleType()
        kind = T.LongType() if c == id_col and isinstance(kind, T.IntegralType) else T.IntegerType() if c == label_col else kind
        # features that are called like the standard columns make way for them
        out.append(q(c).cast(kind).alias(f"{c} (feature)" if c in (STD_ID, STD_LABEL) and c not in (id_col, label_col) else c))
    return df.select(*out)


def classify_files(
    spark: SparkSession, train_path: str, score_path: str, id_col: str, label_col: str, ignored: Sequence[str] = (), fmt: str = "parquet",
    sep: str = ",", schema: T.StructType | None = None, text_options: dict | None = None, settings: Settings = Settings(),
) -> ClassificationRun:
    """The whole classification on any labelled file and its unlabelled twin, whatever their columns are called.

    ``fmt`` is csv or parquet. ``schema`` is that of the labelled file; without one, types are inferred from both files
    together. Columns in ``ignored``, and those that are neither text, boolean nor numbers, are no features. A file that
    lacks a named column or one of the other's features is rejected. ``text_options`` go to ``read_csv``.
    """
    twin = None if schema is None else T.StructType([f for f in schema.fields if f.name != label_col])
    files = [load_data(spark, path, fmt, sep=sep, schema=s, **(text_options or {} if fmt == "csv" else {})) for path, s in ((train_path, schema), (score_path, twin))]
    for df, path, needed in zip(files, (train_path, score_path), ({id_col, label_col, *ignored}, {id_col, *(c for c in files[0].columns if c not in (label_col, *ignored))}), strict=True):
        if missing := sorted(needed - set(df.columns)):
            raise MissingColumns(f"{path} has no column {', '.join(missing)}")
    types = one_schema(*(df.schema for df in files))
    loaded = []
    for df, label, name in zip(files, (label_col, None), ("train", "score"), strict=True):
        columns = [c for c in df.columns if c in files[0].columns and (label or c != label_col)]
        valid, quarantine = standardised(_features(df.select(*map(q, columns)), types, id_col, label_col, ignored), id_col, label)
        write_table(quarantine, new_folder(spark, "quarantine", f"classify_files_{name}"))
        loaded.append(stage(valid, "loaded", f"classify_files_{name}"))
    return classify(*loaded, settings, bundle_home(spark, train_path, settings, id_col, label_col, *ignored), tuple(ignored))


def classify_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_classification(spark, table_path(tables_dir, "quote_train"), table_path(tables_dir, "quote_score"))
    return run.predictions.select(STD_ID, "prediction", "p1")


def saved_bundle(spark: SparkSession, tables_dir: str, family: str = "logistic") -> Bundle:
    """The latest saved bundle for these tables, fitting and saving one first if there is none."""
    train_path = table_path(tables_dir, "quote_train")
    home = bundle_home(spark, train_path, Settings(family))
    path = latest_bundle(spark, home)
    if path is None:
        path = run_classification(spark, train_path, table_path(tables_dir, "quote_score"), family).bundle_path
    return Bundle.load(spark, path)


def best_of_two_families(card: Sequence[Row]) -> list[str]:
    """The names of the two best models of different families. ``card`` has a ``model`` and its ``rank`` in each row."""
    by_family: dict[str, str] = {}
    for r in sorted(card, key=lambda r: r["rank"]):
        by_family.setdefault(r["model"].removesuffix("_tuned"), r["model"])
    return list(by_family.values())[:2]


def predict_with_best_two(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores the scoring quotes with the best models of the two best families.

    Both are saved with their cleaning and encoder, and each has a predictions file of its own.
    """
    prepared = prepare_split(spark, tables_dir)
    models, card = tournament(prepared)
    scoring = loaded_scoring(spark, tables_dir)
    cleaning = prepared.cleaning.aligned_to(scoring)
    encoder = E.encoder_after(cleaning)
    rows = E.stage_vectors(encoder.transform_filled(cleaning.transform_numbers(scoring)).select(STD_ID, "features"), "encoded", "best_two")
    out = None
    # one row for each of the eight models
    for rank, name in enumerate(best_of_two_families(card.collect()), 1):
        save_bundle(spark, new_folder(spark, "best_two", "bundles"), cleaning, encoder, PipelineModel(stages=[models[name]]))
        scores = stage(ML.score(models[name], rows, [STD_ID]), "best_two", "scores")
        write_predictions(scores, new_folder(spark, "best_two", "predictions", name))
        scores = scores.select(F.lit(rank).alias("rank"), STD_ID, F.lit(name).alias("model"), "prediction", "p1")
        out = scores if out is None else out.union(scores)
    return out


def export_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the scoring file with the saved bundle and write id,prediction as delimited text with a header."""
    bundle = saved_bundle(spark, tables_dir)
    scoring = stage(load_quotes(spark, table_path(tables_dir, "quote_score"), labelled=False)[0], "loaded", "export_score")
    scored = stage(bundle.score(scoring), "export_scores")
    path = write_predictions(scored, new_folder(spark, "export_predictions"))
    return spark.read.option("header", True).schema("id bigint, prediction double").csv(path)
