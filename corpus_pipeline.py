"""Turns raw documents into token ids: drops toxic ones and near copies, cuts repeated and benchmark text, encodes the rest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.decontaminate import remove_contaminated
from tabprep.llm.frames import table, written
from tabprep.llm.jaccard_join import keep_one_of_each
from tabprep.llm.pieces import encode_pieces
from tabprep.llm.suffix_dedup import cut_repeated_passages
from tabprep.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labels, doesn't reject."""
    return drop_toxic(docs, table(spark, tables_dir, "labels"))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies (five-word runs, similarity 0.8 or more) the document with the smallest id."""
    return keep_one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that stand in more than one place."""
    return cut_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no ten consecutive words of a benchmark item."""
    return remove_contaminated(docs, table(spark, tables_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    pieces = encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.select("doc_id", F.col("decoded").alias("text"), "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark text", without_benchmark),
    ("pieces", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each reads what the one before has written to the shared folder."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
