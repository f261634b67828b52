"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from playstar.sources.warehouse import Warehouse


def file_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                files_per_batch: int = 1) -> DataFrame:
    """Parquet files landing under ``landing_dir``, oldest first,
    ``files_per_batch`` files per micro-batch.  A file counts however old its
    modification time is, so late deliveries are not passed over."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true")
            .option("maxFileAge", "36500d")
            .parquet(landing_dir))


def batch_label(batch_id: int) -> str:
    return f"mb{batch_id:09d}"


def run_to_end(stream: DataFrame, checkpoint: str,
               handle: Callable[[DataFrame, int], None], output_mode: str = "append") -> None:
    """Process everything that has landed, one micro-batch at a time, then
    stop.  Restarting with the same checkpoint resumes after the last
    committed batch."""
    query = (stream.writeStream.foreachBatch(handle).outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def write_once(wh: Warehouse, table: str, df: DataFrame, batch_id: int) -> None:
    """Write a micro-batch's rows unless that batch's segment already exists
    (a batch replayed after a crash)."""
    label = batch_label(batch_id)
    if not wh.has_write(table, label):
        wh.write(table, df, label)
