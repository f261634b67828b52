"""Keep each listener's current level from the play stream.

A streaming aggregation holds one state row per user, the maximum of
(ts, level): the newest play wins and 'paid' wins a tied millisecond, so the
arrival order never changes the result and a late event cannot overwrite a
newer level.  Updated users are written once per batch id; the current
level of a user is the largest (as_of, level) over those writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.operators.dedupe import latest_per_key
from playstar.plans.staging import clean_logs
from playstar.schemas import PLAY_PAGE, RAW_LOG_SCHEMA, TableSpec, _schema
from playstar.sources.warehouse import Warehouse
from playstar.streaming.common import file_stream, run_to_end, write_once

USER_LEVELS = TableSpec("user_levels", _schema("user_id INT, level STRING, as_of BIGINT"),
                        keys=("user_id",))


def user_levels_stream(spark: SparkSession, landing_dir: str, warehouse: str,
                       checkpoint: str, files_per_batch: int = 8) -> Warehouse:
    wh = Warehouse(spark, warehouse, {USER_LEVELS.name: USER_LEVELS})
    plays = clean_logs(file_stream(spark, landing_dir, RAW_LOG_SCHEMA, files_per_batch)).where(
        F.col("page") == F.lit(PLAY_PAGE))
    newest = plays.groupBy(F.col("userId").alias("user_id")).agg(
        F.max(F.struct(F.col("ts").alias("as_of"), F.col("level").alias("level"))).alias("_n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_once(wh, USER_LEVELS.name,
                   batch.select("user_id", "_n.level", "_n.as_of"), batch_id)

    run_to_end(newest, checkpoint, handle, output_mode="update")
    return wh


def current_levels(wh: Warehouse) -> DataFrame:
    rows = wh.read_or_empty(USER_LEVELS.name)
    return latest_per_key(rows, ["user_id"], "as_of", [F.col("level").desc_nulls_last()])
