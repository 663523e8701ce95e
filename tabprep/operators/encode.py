"""Feature encoding: level indexes, one-hot blocks of k - 1 slots, and the assembled vector.

Columns with few levels are looked up within the row. The levels of the other columns stay on Spark
whatever their number: rows are unpivoted, joined with the level table once for all these columns, and
get back one index per column. ``OneHotEncoder`` and ``VectorAssembler`` turn the
indexes into sparse vectors, so a column of very many levels costs a row no more than any other.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.functions.columns import aggregate_sql, long_strings, lookup_sql, q, sql_double, sql_name, sql_text
from tabprep.functions.roles import STD_ID
from tabprep.operators.clean import CleaningModel, maps_of_few_levels
from tabprep.sources.io import stage


#: Spark counts every file as at least 4 of the 128 MB that a task reads, so a task gets at most 32 of them. Vectors take many
#: times the memory that they take in a file, and model fits keep them in memory: this bounds the rows of a task.
ROWS_PER_FILE = 5_000


def stage_vectors(df: DataFrame, *parts: str) -> DataFrame:
    """Writes encoded rows and reads them back in parts of a bounded number of rows, for model fits."""
    return stage(df, *parts, maxRecordsPerFile=ROWS_PER_FILE)


def index_table(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """(column_name, value, count, index): index 0 for the most frequent level, ties by value ascending."""
    return indexed(long_strings(df, categorical).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))


def indexed(levels: DataFrame) -> DataFrame:
    """``index_table`` from a (column_name, value, count) table."""
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return levels.where(F.col("value").isNotNull()).withColumn("index", (F.row_number().over(w) - 1).cast("double"))


def one_hot_table(index: DataFrame) -> DataFrame:
    """(column_name, value, slot, width): k - 1 slots per column of k >= 2 levels, the last level all zeros."""
    k = F.count(F.lit(1)).over(Window.partitionBy("column_name"))
    t = index.withColumn("_k", k).where(F.col("_k") >= 2)
    return t.select(
        "column_name", "value",
        F.when(F.col("index") < F.col("_k") - 1, F.col("index").cast("int")).alias("slot"),
        (F.col("_k") - 1).cast("int").alias("width"),
    )


class Block(NamedTuple):
    """The one-hot slots of a column: one less than it has levels."""

    column: str
    levels: int
    top: str  # the most frequent level, whose index is 0


@dataclass
class Encoder:
    """A fitted layout: numeric slots, then one k - 1 block per categorical column, in schema order.

    ``index`` has (column_name, value, index) for each level of the table that the encoder was fitted on. ``codes`` has the
    same for levels as they come, where a cleaning is known that would rewrite them.
    """

    numeric: list[str]
    blocks: list[Block]
    index: DataFrame
    pipeline: PipelineModel
    codes: DataFrame | None = None

    def transform(self, df: DataFrame, features: str = "features", key: str = STD_ID) -> DataFrame:
        """``df`` with its vectors. A level that the encoder doesn't know has no slot. ``key`` has no value twice."""
        return self._vectors(df, self.index, self._index_maps, False, features, key)

    def transform_filled(self, df: DataFrame, key: str = STD_ID) -> DataFrame:
        """The vectors of a table whose levels are filled but not yet aligned and folded. Unknown levels count as the mode."""
        return self._vectors(df, self.codes, self._code_maps, True, "features", key)

    @cached_property
    def _index_maps(self) -> tuple[dict[str, dict[str, object]], set[str]]:
        return maps_of_few_levels(self.index, "index")

    @cached_property
    def _code_maps(self) -> tuple[dict[str, dict[str, object]], set[str]]:
        return maps_of_few_levels(self.codes, "index")

    def _vectors(self, df: DataFrame, codes: DataFrame, few: tuple[dict[str, dict[str, object]], set[str]], unknown_to_mode: bool, features: str, key: str) -> DataFrame:
        maps, many = few
        joined = [b for b in self.blocks if b.column in many]
        if joined:
            # the most frequent levels need no lookup, which keeps most cells out of the join
            rare = [f"{sql_text(b.column)}, nullif(CAST({sql_name(b.column)} AS STRING), {sql_text(b.top)})" for b in joined]
            cells = df.selectExpr(f"{sql_name(key)} AS _row", f"stack({len(rare)}, {', '.join(rare)}) AS (column_name, value)").where("value IS NOT NULL")
            places = cells.join(codes.select("column_name", "value", "index"), ["column_name", "value"])
            by_row = places.groupBy("_row").agg(F.map_from_entries(F.collect_list(F.struct("column_name", "index"))).alias("_places"))
            columns, df = df.columns, df.join(by_row, q(key) == F.col("_row"), "left")
        else:
            columns = df.columns

        def found(b: Block) -> str:
            if b.column in many:
                return f"try_element_at(_places, {sql_text(b.column)})"
            return lookup_sql({k: sql_double(v) for k, v in maps.get(b.column, {}).items()}, sql_name(b.column))

        if self.blocks:
            df = df.selectExpr(*map(sql_name, columns), *(
                f"CASE WHEN {sql_name(b.column)} = {sql_text(b.top)} THEN 0D WHEN {sql_name(b.column)} IS NULL THEN {b.levels - 1}D "
                f"ELSE coalesce({found(b)}, {0 if unknown_to_mode else b.levels - 1}D) END AS {sql_name(b.column + '_Index')}"
                for b in self.blocks
            ))
        out = self.pipeline.transform(df)
        kept = [c for c in out.columns if c != "features" and c not in {b.column + end for b in self.blocks for end in ("_Index", "_vec")}]
        # a width instead of a name for every slot: names of very many levels would travel with each plan and file
        width = {"ml_attr": {"num_attrs": self.width}}
        return out.select(*map(q, kept), F.col("features").alias(features, metadata=width))

    def to_arrays(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """keep..., features array<double>."""
        return self.transform(df).select(*keep, vector_to_array("features").alias("features"))

    def layout_frame(self, spark: SparkSession) -> DataFrame:
        """(position, column_name, value): what each slot of the vector stands for; value is NULL for numbers."""
        numbers = spark.createDataFrame([(i, c, None) for i, c in enumerate(self.numeric)], "position int, column_name string, value string")
        offsets, at = [], len(self.numeric)
        for b in self.blocks:
            offsets.append((b.column, at, b.levels))
            at += b.levels - 1
        places = self.index.join(spark.createDataFrame(offsets, "column_name string, first int, levels int"), "column_name")
        slots = places.where("index < levels - 1").select((F.col("first") + F.col("index")).cast("int").alias("position"), "column_name", "value")
        return numbers.union(slots)

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(b.levels - 1 for b in self.blocks)

    def save(self, path: str) -> None:
        self.pipeline.save(f"{path}/pipeline")
        self.index.write.parquet(f"{path}/index")
        if self.codes is not None:
            self.codes.write.parquet(f"{path}/codes")
        spec = {"numeric": self.numeric, "blocks": self.blocks, "codes": self.codes is not None}
        self.index.sparkSession.createDataFrame([(json.dumps(spec),)], "spec string").write.text(f"{path}/layout")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        spec = json.loads(spark.read.text(f"{path}/layout").first()[0])
        codes = spark.read.parquet(f"{path}/codes") if spec["codes"] else None
        return cls(spec["numeric"], [Block(*b) for b in spec["blocks"]], spark.read.parquet(f"{path}/index"), PipelineModel.load(f"{path}/pipeline"), codes)


def fit_encoder(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], index: DataFrame | None = None) -> Encoder:
    """Fit on ``df`` (or on a precomputed index table, for example over two tables together).

    Numeric columns NULL in every row and categorical columns with fewer than
    two levels get no slot.
    """
    row = aggregate_sql(df, [f"count({sql_name(c)}) AS c{i}" for i, c in enumerate(numeric)]).first() if numeric else {}
    filled = [c for i, c in enumerate(numeric) if row[f"c{i}"] > 0]
    return make_encoder(filled, categorical, index if index is not None else index_table(df, categorical))


def encoder_after(cleaning: CleaningModel) -> Encoder:
    """The encoder of the cleaned training table, without a pass over it, for tables that are only filled and capped."""
    numeric = [c for c in cleaning.roles.numeric if c in cleaning.number_fills]
    encoder = make_encoder(numeric, cleaning.roles.categorical, indexed(cleaning.cleaned_levels()))
    places = encoder.index.select("column_name", F.col("value").alias("replacement"), "index")
    encoder.codes = stage(cleaning.level_map.join(places, ["column_name", "replacement"]).select("column_name", "value", "index"), "codes")
    return encoder


def make_encoder(numeric: Sequence[str], categorical: Sequence[str], index: DataFrame) -> Encoder:
    """An encoder of numeric columns that hold values, and of the levels in an index table."""
    spark = index.sparkSession
    index = stage(index.select("column_name", "value", "index"), "index")
    # one row for each column
    sizes = {r["column_name"]: r for r in index.groupBy("column_name").agg(F.count(F.lit(1)).alias("levels"), F.min_by("value", "index").alias("top")).collect()}
    blocks = [Block(c, sizes[c]["levels"], sizes[c]["top"]) for c in categorical if c in sizes and sizes[c]["levels"] > 1]
    stages = []
    if blocks:
        # sizes come from one row holding each column's largest index: no pass over the data
        top = spark.createDataFrame([tuple(float(b.levels - 1) for b in blocks)], ", ".join(f"{sql_name(b.column + '_Index')} double" for b in blocks))
        stages.append(OneHotEncoder(inputCols=[f"{b.column}_Index" for b in blocks], outputCols=[f"{b.column}_vec" for b in blocks], dropLast=True).fit(top))
    stages.append(VectorAssembler(inputCols=[*numeric, *(f"{b.column}_vec" for b in blocks)], outputCol="features", handleInvalid="keep"))
    return Encoder(list(numeric), blocks, index, PipelineModel(stages))


def union_index(frames: Sequence[DataFrame], categorical: Sequence[str]) -> DataFrame:
    """An index table counted over several tables together, matched by column name."""
    levels = None
    for df in frames:
        part = long_strings(df, [c for c in categorical if c in df.columns])
        levels = part if levels is None else levels.unionByName(part)
    return indexed(levels.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
