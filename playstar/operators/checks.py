"""Constraint checks.  NOT NULL and length checks stop a load; key and
reference audits only report.  Each check is one aggregation pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ConstraintViolation(RuntimeError):
    """Raised when a load would write rows that break a required rule."""


def check_constraints(df: DataFrame, not_null: Sequence[str],
                      max_lengths: Mapping[str, int]) -> DataFrame:
    """One row per (column_name, rule) with the number of violating rows.

    ``not_null`` counts NULLs; ``max_length`` counts values longer than the
    limit in characters (a NULL is no violation).  Computed in one pass.
    """
    aggs, meta = [], []
    for c in not_null:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_v{len(aggs)}"))
        meta.append((c, "not_null", None))
    for c, limit in max_lengths.items():
        aggs.append(F.count_if(F.char_length(F.col(c)) > F.lit(limit)).alias(f"_v{len(aggs)}"))
        meta.append((c, "max_length", limit))
    totals = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                     F.lit(lim).cast("int").alias("limit"),
                     F.col(f"_v{i}").cast("long").alias("violations"))
            for i, (c, r, lim) in enumerate(meta)]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def assert_no_violations(report: DataFrame, what: str) -> None:
    """Raise :class:`ConstraintViolation` when any count is above zero."""
    bad = report.where("violations > 0").collect()  # at most one row per rule
    if bad:
        detail = ", ".join(f"{r['column_name']} {r['rule']}: {r['violations']}" for r in bad)
        raise ConstraintViolation(f"{what} rejected: {detail}")


CHECK_MARKER = "constraint check failed"


def guard_rules(df: DataFrame, not_null: Sequence[str], max_lengths: Mapping[str, int]) -> DataFrame:
    """Make every row that breaks a rule fail the job that evaluates it.

    Used on the DataFrame being written, so a violation aborts the write
    itself (no second pass over the data) and the committer leaves nothing
    behind.  :func:`run_guarded` turns the failure into
    :class:`ConstraintViolation`.
    """
    out = []
    for c in df.columns:
        col = F.col(c)
        bad = F.lit(False)
        if c in not_null:
            bad = bad | col.isNull()
        if c in max_lengths:
            bad = bad | F.coalesce(F.char_length(col) > F.lit(max_lengths[c]), F.lit(False))
        if c in not_null or c in max_lengths:
            msg = F.lit(f"{CHECK_MARKER}: {c} breaks its rule")
            col = F.when(bad, F.raise_error(msg)).otherwise(col)
        out.append(col.alias(c))
    return df.select(*out)


def run_guarded(action, what: str):
    """Run ``action()``; a failure raised by :func:`guard_rules` becomes
    :class:`ConstraintViolation`."""
    try:
        return action()
    except Exception as exc:  # Spark wraps the task failure in its own types
        if CHECK_MARKER in str(exc):
            detail = str(exc).split(CHECK_MARKER, 1)[1].split("\n", 1)[0]
            raise ConstraintViolation(f"{what} rejected{detail}") from None
        raise


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row count ``n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def orphan_rows(child: DataFrame, parent: DataFrame, on: Mapping[str, str]) -> DataFrame:
    """Child rows whose non-NULL key has no row in the parent."""
    keyed = child
    for c in on:
        keyed = keyed.where(F.col(c).isNotNull())
    p = parent.select(*[F.col(pc).alias(cc) for cc, pc in on.items()]).distinct()
    return keyed.join(p, list(on.keys()), "left_anti")


def count_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of key values held by more than one row, as a one-row frame."""
    return duplicate_keys(df, keys).agg(F.count(F.lit(1)).cast("long").alias("violations"))


def count_orphans(child: DataFrame, parent: DataFrame, on: Mapping[str, str]) -> DataFrame:
    return orphan_rows(child, parent, on).agg(F.count(F.lit(1)).cast("long").alias("violations"))


def audit_report(spark: SparkSession, checks: Mapping[str, DataFrame]) -> DataFrame:
    """Stack one-row ``violations`` frames into (check_name, violations)."""
    parts = [df.select(F.lit(name).alias("check_name"), "violations") for name, df in checks.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
