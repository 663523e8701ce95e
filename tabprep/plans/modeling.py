"""Encoding, training, tuning and scoring jobs on the cleaned quote tables.

The split is by the id hash (u(24, id) < 0.7 trains), so it does not depend on
partitioning. Cleaning and encoding are fitted on the training part only and
applied to both parts; the encoded parts are written once and read back, so
every fit reads the same small feature table instead of recomputing cleaning.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.columns import unit_hash
from tabprep.functions.roles import STD_ID, STD_LABEL
from tabprep.operators import encode as E
from tabprep.operators import metrics as M
from tabprep.operators import models as ML
from tabprep.operators.clean import CleaningModel
from tabprep.operators.linear_parts import strongest_columns
from tabprep.plans.cleaning import fit_training_cleaning, fitted_cleaning, loaded_scoring, loaded_training
from tabprep.sources.io import new_folder, stage, write_table

SPLIT_SEED = 24
TRAIN_SHARE = 0.7
KEEP = [STD_ID, STD_LABEL]


@dataclass
class Prepared:
    cleaning: CleaningModel
    encoder: E.Encoder
    train: DataFrame
    validation: DataFrame


def split(df: DataFrame, seed: int = SPLIT_SEED, share: float = TRAIN_SHARE) -> tuple[DataFrame, DataFrame]:
    u = unit_hash(seed, STD_ID)
    return df.where(u < F.lit(share)), df.where(u >= F.lit(share))


def prepare_split(spark: SparkSession, tables_dir: str, seed: int = SPLIT_SEED) -> Prepared:
    """Load, split, fit cleaning and encoding on the training part, and write both encoded parts once."""
    loaded = loaded_training(spark, tables_dir)
    train, validation = split(loaded, seed)
    cleaning = fit_training_cleaning(train)
    enc = E.encoder_after(cleaning)
    # validation rows are new data to the fitted cleaning: unseen levels become the mode
    etr, eva = (E.stage_vectors(encoded(cleaning, enc, part), "encoded", name) for part, name in ((train, "train"), (validation, "validation")))
    return Prepared(cleaning, enc, etr, eva)


def encoded(cleaning: CleaningModel, encoder: E.Encoder, loaded: DataFrame) -> DataFrame:
    """Id, label and feature vector of a loaded table, cleaned and encoded in one pass."""
    return encoder.transform_filled(cleaning.transform_numbers(loaded)).select(*KEEP, "features")


def _clean_all(spark: SparkSession, tables_dir: str) -> tuple[CleaningModel, DataFrame]:
    model, loaded, _ = fitted_cleaning(spark, tables_dir)
    return model, stage(model.transform_training(loaded), "cleaned", "quote_train")


# --------------------------------------------------------------------------- encoding reports

def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, cleaned = _clean_all(spark, tables_dir)
    return E.index_table(cleaned, model.roles.categorical)


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, cleaned = _clean_all(spark, tables_dir)
    return E.one_hot_table(E.index_table(cleaned, model.roles.categorical))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, cleaned = _clean_all(spark, tables_dir)
    return E.fit_encoder(cleaned, model.roles.numeric, model.roles.categorical).layout_frame(spark)


def encode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, cleaned = _clean_all(spark, tables_dir)
    enc = E.fit_encoder(cleaned, model.roles.numeric, model.roles.categorical)
    return enc.to_arrays(cleaned, KEEP)


def _encode_both(spark: SparkSession, tables_dir: str, on_union: bool) -> DataFrame:
    model, cleaned = _clean_all(spark, tables_dir)
    loaded = loaded_scoring(spark, tables_dir)
    scoring = stage(model.aligned_to(loaded).transform_scoring(loaded), "cleaned", "quote_score")
    r = model.roles
    index = E.union_index([cleaned, scoring], r.categorical) if on_union else None
    enc = E.fit_encoder(cleaned, r.numeric, r.categorical, index=index)
    tr = enc.to_arrays(cleaned, KEEP).select(F.lit("train").alias("origin"), STD_ID, STD_LABEL, "features")
    sc = enc.to_arrays(scoring, [STD_ID]).select(
        F.lit("score").alias("origin"), STD_ID, F.lit(None).cast("int").alias(STD_LABEL), "features"
    )
    name = "encode_on_union" if on_union else "encode_train_and_scoring"
    # arrays with a number for every slot are most of what is written, and mostly zeros
    a = write_table(tr, new_folder(spark, name, "train"), compression="zstd")
    b = write_table(sc, new_folder(spark, name, "score"), compression="zstd")
    return spark.read.parquet(a).unionByName(spark.read.parquet(b))


def encode_train_and_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _encode_both(spark, tables_dir, on_union=False)


def encode_on_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _encode_both(spark, tables_dir, on_union=True)


# --------------------------------------------------------------------------- training

def _train_and_score(spark: SparkSession, tables_dir: str, family: str) -> DataFrame:
    p = prepare_split(spark, tables_dir)
    model = ML.fit(family, p.train)
    return ML.score(model, p.validation, KEEP).select(STD_ID, STD_LABEL, "prediction", "p1")


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _train_and_score(spark, tables_dir, "logistic")


def train_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _train_and_score(spark, tables_dir, "tree")


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _train_and_score(spark, tables_dir, "forest")


def train_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _train_and_score(spark, tables_dir, "boosted")


# columns reported per family for its grid points
_GRID_COLUMNS = {
    "logistic": [("regParam", "reg_param", "double"), ("elasticNetParam", "elastic_net", "double")],
    "tree": [("maxDepth", "max_depth", "int"), ("maxBins", "max_bins", "int")],
    "forest": [("numTrees", "num_trees", "int")],
    "boosted": [("maxIter", "max_iter", "int"), ("maxDepth", "max_depth", "int")],
}


def grid_table(spark: SparkSession, family: str, scores) -> DataFrame:
    """One row per grid point with its mean fold AUC; the first best point is chosen."""
    best = max(range(len(scores)), key=lambda i: (scores[i][1], -i))
    cols = _GRID_COLUMNS[family]
    rows = [tuple(params[p] for p, _, _ in cols) + (auc, i == best) for i, (params, auc) in enumerate(scores)]
    schema = ", ".join(f"{name} {t}" for _, name, t in cols) + ", mean_auc double, chosen boolean"
    return spark.createDataFrame(rows, schema)


def _tune(spark: SparkSession, tables_dir: str, family: str) -> DataFrame:
    p = prepare_split(spark, tables_dir)
    _, scores = ML.tune(family, p.train)
    return grid_table(spark, family, scores)


def tune_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tune(spark, tables_dir, "logistic")


def tune_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tune(spark, tables_dir, "tree")


def tune_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tune(spark, tables_dir, "forest")


def tune_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tune(spark, tables_dir, "boosted")


def tournament(p: Prepared) -> tuple[dict, DataFrame]:
    """All four families untuned and tuned on one encoded split: the models by name, and their ranked validation metrics."""
    def fit_family(family: str):
        return family, ML.fit(family, p.train), ML.tune(family, p.train)[0]

    # the families are independent: their Spark jobs run side by side from driver threads. Tuning runs several fits for each
    with ThreadPoolExecutor(max_workers=ML.fits_at_once(4 * p.train.count())) as pool:
        fitted = list(pool.map(fit_family, ML.FAMILIES))
    models = {name: model for family, untuned, tuned in fitted for name, model in ((family, untuned), (f"{family}_tuned", tuned))}
    scored = None
    for name, model in models.items():
        s = ML.score(model, p.validation, KEEP).withColumn("model", F.lit(name))
        scored = s if scored is None else scored.unionByName(s)
    hist = M.score_histogram(scored, ["model"], label=STD_LABEL)
    card = M.rank_models(M.scorecard(hist, ["model"]), "model")
    table = card.select(
        "model", F.col("model").endswith("_tuned").alias("tuned"), "auc", "accuracy", "gini", "log_loss", "rank"
    )
    return models, stage(table, "model_tournament")


def model_tournament(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four families untuned and tuned on one encoded split, ranked by validation AUC then log loss."""
    return tournament(prepare_split(spark, tables_dir))[1]


def _fit_on_all(spark: SparkSession, tables_dir: str) -> tuple[CleaningModel, E.Encoder, DataFrame, LogisticRegressionModel]:
    """Unpenalised logistic regression on all cleaned, encoded training quotes, with what it was fitted on."""
    model, cleaned = _clean_all(spark, tables_dir)
    enc = E.fit_encoder(cleaned, model.roles.numeric, model.roles.categorical)
    rows = E.stage_vectors(enc.transform(cleaned).select(*KEEP, "features"), "encoded", "all")
    return model, enc, rows, ML.estimator("logistic").setMaxIter(1000).setTol(1e-12).fit(rows)


def fit_logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpenalised logistic regression on all cleaned, encoded training quotes: one row per slot plus the intercept."""
    _, enc, _, lr = _fit_on_all(spark, tables_dir)
    coefficients = spark.createDataFrame(list(enumerate(lr.coefficients.toArray().tolist())), "position int, coefficient double")
    intercept = spark.createDataFrame([(-1, "(intercept)", None, float(lr.intercept))], "position int, column_name string, value string, coefficient double")
    return enc.layout_frame(spark).join(coefficients, "position").unionByName(intercept)


def explain_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every scoring quote, the three columns that moved its conversion probability most, and the rest."""
    cleaning, enc, rows, lr = _fit_on_all(spark, tables_dir)
    loaded = loaded_scoring(spark, tables_dir)
    scoring = stage(cleaning.aligned_to(loaded).transform_scoring(loaded), "cleaned", "quote_score")
    return strongest_columns(enc.transform(scoring), rows, enc, lr.coefficients.toArray(), float(lr.intercept))


def score_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression on all cleaned training quotes, applied to the cleaned scoring quotes."""
    train, scoring = loaded_training(spark, tables_dir), loaded_scoring(spark, tables_dir)
    cleaning = fit_training_cleaning(train).aligned_to(scoring)
    enc = E.encoder_after(cleaning)
    model = ML.fit("logistic", E.stage_vectors(encoded(cleaning, enc, train), "encoded", "all"))
    return ML.score(model, enc.transform_filled(cleaning.transform_numbers(scoring)), [STD_ID])
