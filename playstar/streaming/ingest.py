"""Stream raw log files into staging, quarantining bad lines.

Bad lines never stop the stream: each micro-batch splits its lines into
staged rows and quarantined lines with their reason.  Both outputs are
written once per batch id, and the checkpoint records which files were
consumed, so a restart neither repeats nor skips a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.operators.cleaning import drop_null_keys
from playstar.plans.ingest import LOG_LENGTH_LIMITS
from playstar.plans.staging import LOG_KEYS
from playstar.schemas import JSON_LINES_SCHEMA, STAGING_LOGS, TableSpec, _schema
from playstar.sources.json_ingest import TOO_LONG, parse_lines
from playstar.sources.warehouse import Warehouse
from playstar.streaming.common import file_stream, run_to_end, write_once

STAGED = TableSpec(
    "staged_log_lines",
    T.StructType(list(_schema("path STRING, line_no INT").fields) + list(STAGING_LOGS.schema.fields)),
    keys=("path", "line_no"))
QUARANTINE = TableSpec("quarantine", _schema("path STRING, line_no INT, reason STRING"),
                       keys=("path", "line_no"))


def classify(lines: DataFrame) -> DataFrame:
    """Parsed lines with ``reason`` (NULL for a good line)."""
    parsed = parse_lines(lines, STAGING_LOGS.schema)
    too_long = F.lit(False)
    for c, limit in LOG_LENGTH_LIMITS.items():
        too_long = too_long | F.coalesce(F.char_length(c) > F.lit(limit), F.lit(False))
    return parsed.withColumn("reason", F.coalesce(F.col("_reason"), F.when(too_long, TOO_LONG))
                             ).drop("_reason")


def ingest_log_stream(spark: SparkSession, landing_dir: str, warehouse: str,
                      checkpoint: str, files_per_batch: int = 8) -> Warehouse:
    """Run the ingest stream over every landed file; returns the warehouse
    holding ``staged_log_lines`` and ``quarantine``."""
    wh = Warehouse(spark, warehouse, {STAGED.name: STAGED, QUARANTINE.name: QUARANTINE})

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = classify(batch.where(F.col("path").startswith("log_data/")))
        good = drop_null_keys(lines.where(F.col("reason").isNull()), LOG_KEYS)
        write_once(wh, QUARANTINE.name,
                   lines.where(F.col("reason").isNotNull()).select("path", "line_no", "reason"),
                   batch_id)
        write_once(wh, STAGED.name, good.select(*STAGED.columns), batch_id)

    run_to_end(file_stream(spark, landing_dir, JSON_LINES_SCHEMA, files_per_batch), checkpoint,
               handle)
    return wh


def staged_lines(wh: Warehouse) -> DataFrame:
    return wh.read_or_empty(STAGED.name)
