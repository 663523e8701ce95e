"""Readers, writers and the shared work folder.

Written tables go under the folder the session names in ``spark.checkpoint.dir``
(a shared file system on a cluster). Every write goes to a new folder of its
own, so nothing written earlier is ever removed or appended to.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.functions.columns import q
from tabprep.sources.schemas import schema_differences

FORMATS = ("csv", "parquet")


class SchemaMismatch(ValueError):
    """A file's columns or types differ from the declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet scan; with a schema, the file's own schema must match it first."""
    if schema is not None:
        check_schema(spark.read.parquet(path).schema, schema, path)
        return spark.read.schema(schema).parquet(path)
    return spark.read.parquet(path)


def read_csv(
    spark: SparkSession, path: str, sep: str = ",", schema: T.StructType | None = None, header: bool = True,
    null_mark: str | None = None, line_breaks: bool = False,
) -> DataFrame:
    """Delimited text with a header; types inferred unless a schema is declared.

    ``null_mark`` is how NULL is written; without one, NULL and an empty text are the same. With ``line_breaks``, quoted
    values may hold them; a file is then read by one task. Files of ``write_csv`` need both, and give back every value.
    """
    r = spark.read.option("header", header).option("sep", sep)
    if null_mark is not None:
        r = r.option("nullValue", null_mark).option("escape", '"')
    if line_breaks:
        r = r.option("multiLine", True).option("lineSep", "\n")
    df = r.schema(schema).option("enforceSchema", False).csv(path) if schema is not None else r.option("inferSchema", True).csv(path)
    return _marks(df, f"\\\\({_MARKED})", "$1") if null_mark == NULL_MARK else df


#: How ``write_csv`` writes NULL. A text that reads the same, but for more backslashes, gets one more of them.
NULL_MARK = "\\N"
_MARKED = "\\\\+N"


def _marks(df: DataFrame, pattern: str, new: str) -> DataFrame:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.regexp_replace(q(c), rf"^{pattern}\z", new) for c in texts})


def write_csv(df: DataFrame, path: str, sep: str = ",") -> str:
    """Delimited text with a header that keeps NULL, NaN, empty texts, white space, quotes and line breaks apart."""
    texts = _marks(df, f"({_MARKED})", "\\\\$1")
    texts.write.mode("errorifexists").options(header=True, sep=sep, quoteAll=True, escape='"', nullValue=NULL_MARK, emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    return path


def load_data(spark: SparkSession, path: str, fmt: str = "parquet", sep: str = ",", schema: T.StructType | None = None, **options) -> DataFrame:
    """Read CSV or Parquet; any other format is rejected. ``options`` are those of ``read_csv``."""
    if fmt == "csv":
        return read_csv(spark, path, sep=sep, schema=schema, **options)
    if fmt == "parquet":
        return read_parquet(spark, path, schema=schema)
    raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")


_WIDER = ("int", "bigint", "double")


def one_schema(*schemas: T.StructType) -> dict[str, T.DataType]:
    """A type for each column that the values of all these files fit in: the wider number, or else text."""
    types: dict[str, T.DataType] = {}
    for f in (f for s in schemas for f in s.fields):
        old = types.setdefault(f.name, f.dataType)
        if old != f.dataType:
            names = [old.simpleString(), f.dataType.simpleString()]
            types[f.name] = max((old, f.dataType), key=lambda t: _WIDER.index(t.simpleString())) if set(names) <= set(_WIDER) else T.StringType()
    return types


def check_schema(actual: T.StructType, expected: T.StructType, what: str = "input") -> None:
    problems = schema_differences(expected, actual)
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh, unused folder path under the work root for one write."""
    return os.path.join(work_root(spark), "tabprep", *parts, uuid.uuid4().hex)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", **options) -> str:
    """Write to a path that must not exist yet and return it."""
    w = df.write.mode("errorifexists")
    for k, v in options.items():
        w = w.option(k, v)
    w.format(fmt).save(path)
    return path


def stage(df: DataFrame, *parts: str, **options) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back: cuts lineage and survives executor loss."""
    spark = df.sparkSession
    path = write_table(df, new_folder(spark, *parts), **options)
    return spark.read.parquet(path)


def write_predictions(df: DataFrame, path: str, id_col: str = "id", prediction_col: str = "prediction") -> str:
    """Comma-separated id and prediction with a header line, written by the executors."""
    out = df.select(id_col, prediction_col)
    out.write.mode("errorifexists").option("header", True).csv(path)
    return path


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: folders and globs as they are, a single file as a glob of itself.

    Whether the path is a folder is asked of the Hadoop file system, so this
    works on HDFS and object stores as well as local disks.
    """
    if any(ch in path for ch in "*?["):
        return path
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return path[:-1] + f"[{path[-1]}]"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme and full folder, the same from any working directory."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def file_state(spark: SparkSession, path: str) -> str:
    """Changes when the files under a path do: their full path, total size and latest time."""
    fs, p = _fs(spark, path)
    status = fs.getFileStatus(p)
    times = [status.getModificationTime(), *(s.getModificationTime() for s in (fs.listStatus(p) if status.isDirectory() else ()))]
    return f"{qualified(spark, path)}|{fs.getContentSummary(p).getLength()}|{max(times)}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system API (local, HDFS or object stores)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder with all it holds. Only for folders that the caller has made itself in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file (a completion marker) through the Hadoop file system API."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    return "\n".join(r[0] for r in spark.read.text(path).collect())
