"""Projection, cleaning and filtering operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.functions.text import blank_to_null as blank_expr
from playstar.functions.text import empty_to_null as empty_expr


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def empty_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Turn empty strings into NULL in ``cols`` (default: every string column)."""
    targets = set(string_columns(df) if cols is None else cols)
    return df.select(*[empty_expr(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def blank_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Turn empty or ASCII-white-space-only strings into NULL, untrimmed otherwise."""
    targets = set(string_columns(df) if cols is None else cols)
    return df.select(*[blank_expr(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def strict_cast(col: Column, data_type: str, what: str) -> Column:
    """Cast that fails the job on a non-NULL value that does not convert.

    Written with ``try_cast`` plus ``raise_error`` so that it fails whatever
    the session's ANSI setting is.
    """
    parsed = col.try_cast(data_type)
    return F.when(col.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"cannot convert {what} value '"),
                                         col.cast("string"), F.lit(f"' to {data_type}")))
                  ).otherwise(parsed)


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Remove rows where any of ``keys`` is NULL."""
    return df.na.drop(how="any", subset=list(keys))


def filter_events(df: DataFrame, page: str | None, column: str = "page") -> DataFrame:
    """Keep rows whose ``column`` equals ``page`` exactly; ``None`` keeps all."""
    return df if page is None else df.where(F.col(column) == F.lit(page))


def project(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select output columns by name: values are source column names,
    expressions or constants wrapped with ``F.lit``."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, each cast to its declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
