"""Column roles derived from a schema: id, label, ignored, categorical, numeric.

Roles depend on names and types only, never on values, so they are computed
on the driver from ``df.schema`` without running a job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Key, label and non-feature columns of the quote tables as delivered.
QUOTE_ID = "quote_id"
QUOTE_LABEL = "converted"
QUOTE_IGNORED = ("quote_date", "agency_id", "sales_14")

# Standard names after loading (the key and label are renamed, the date dropped).
STD_ID = "id"
STD_LABEL = "label"
STD_IGNORED = ("agency_id", "sales_14")

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType)


@dataclass(frozen=True)
class ColumnRoles:
    """Column names by role, in schema order."""

    id: str
    label: str | None
    ignored: tuple[str, ...]
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    types: tuple[tuple[str, str], ...] = ()

    @classmethod
    def from_schema(
        cls,
        schema: T.StructType,
        id_col: str = QUOTE_ID,
        label_col: str | None = QUOTE_LABEL,
        ignored: tuple[str, ...] = QUOTE_IGNORED,
    ) -> "ColumnRoles":
        ign, cat, num = [], [], []
        for f in schema.fields:
            if f.name == id_col or f.name == label_col:
                continue
            if f.name in ignored:
                ign.append(f.name)
            elif isinstance(f.dataType, T.StringType):
                cat.append(f.name)
            elif isinstance(f.dataType, NUMERIC_TYPES):
                num.append(f.name)
            else:
                ign.append(f.name)
        names = {f.name for f in schema.fields}
        return cls(
            id=id_col,
            label=label_col if label_col in names else None,
            ignored=tuple(ign),
            categorical=tuple(cat),
            numeric=tuple(num),
            types=tuple((f.name, f.dataType.simpleString()) for f in schema.fields),
        )

    @classmethod
    def of(cls, df: DataFrame, **kw) -> "ColumnRoles":
        return cls.from_schema(df.schema, **kw)

    @classmethod
    def standard(cls, df: DataFrame) -> "ColumnRoles":
        """Roles of a loaded table, whose key and label carry the standard names."""
        return cls.from_schema(df.schema, STD_ID, STD_LABEL, STD_IGNORED)

    def role_of(self, name: str) -> str:
        if name == self.id:
            return "id"
        if name == self.label:
            return "label"
        if name in self.categorical:
            return "categorical"
        if name in self.numeric:
            return "numeric"
        return "ignored"

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def type_of(self, name: str) -> str:
        return dict(self.types)[name]

    def doubles(self) -> tuple[str, ...]:
        return tuple(c for c in self.numeric if self.type_of(c) == "double")


def short_type(dt: T.DataType) -> str:
    """Short SQL type name: bigint, int, double, string, date, ..."""
    return dt.simpleString()
