"""A file layout of the fact in which filters on date or on listener skip most files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.operators.ordered import running_total
from playstar.operators.sequence import numbered_rows
from playstar.plans.load import StarLoader, _warehouse, full_load
from playstar.plans.upkeep import FILE_BYTES, check_same_rows
from playstar.schemas import SONGPLAYS
from playstar.sources.warehouse import Warehouse

# Fewest stretches of time, and of listeners within each.
FEWEST = 8
# Neighbouring filter values that one task counts the files of.
SLICE_BITS = 12


def cluster(wh: Warehouse) -> None:
    """Store the fact anew in a grid of files: stretches of time, each cut by listener.

    All cells hold equally many rows, give or take one, so neither a busy day nor a busy
    listener makes a large file.  With n files, a day is found in about the square root of n
    of them, and so is a listener.  Rows are compared before readers see the new files.
    """
    segments = wh.current_segments(SONGPLAYS.name)
    if not wh.count(SONGPLAYS.name):
        return
    size = sum(map(wh.stored_bytes, segments))
    side = max(FEWEST, math.ceil(math.sqrt(size / FILE_BYTES)))
    by_time, total = numbered_rows(wh.read(SONGPLAYS.name), ["start_time", "songplay_id"], 0, "_at")
    stretches = by_time.withColumn("_stretch", F.expr(f"_at * {side} div {total}")).drop("_at")
    placed, _ = numbered_rows(stretches, ["_stretch", "user_id", "songplay_id"], 0, "_at")
    cell = F.expr(f"_at * {side * side} div {total}").cast("int")
    wh.replace(SONGPLAYS.name, [(segments, placed.repartitionById(side * side, cell))], check=check_same_rows)


def files_per_filter(fact: DataFrame) -> DataFrame:
    """Per date and per listener: its plays, and the files whose value range includes it."""
    filters = {"start_date": F.unix_date(F.to_date("start_time")), "user_id": F.col("user_id")}
    rows = fact.select(F.col("_metadata.file_path").alias("file"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("filter_column"), value.alias("value")) for name, value in filters.items()
    ])).alias("f")).select("file", "f.*")
    per_file = rows.groupBy("file", "filter_column").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    edges = per_file.select("filter_column", F.explode(F.array(
        F.struct(F.col("low").cast("long").alias("value"), F.lit(1).alias("change")),
        F.struct((F.col("high").cast("long") + 1).alias("value"), F.lit(-1).alias("change")))).alias("e")).select(
        "filter_column", "e.*", F.lit(0).alias("plays"))
    values = rows.select(
        "filter_column", F.col("value").cast("long"), F.lit(0).alias("change"), F.lit(1).alias("plays"))
    moments = edges.unionByName(values).groupBy("filter_column", "value").agg(
        F.sum("change").alias("change"), F.sum("plays").alias("n_plays")).withColumn(
        "slice", F.shiftright("value", SLICE_BITS))
    counted = running_total(moments, ["filter_column"], "slice", "value", "change").where("n_plays > 0")
    files = fact.select(F.count_distinct("_metadata.file_path")).first()[0]
    day = F.date_from_unix_date(F.col("value").cast("int")).cast("string")
    return counted.select(
        "filter_column", F.when(F.col("filter_column") == "start_date", day).otherwise(
            F.col("value").cast("string")).alias("filter_value"),
        "n_plays", F.col("total").alias("n_files"), F.lit(files).cast("long").alias("files_total"))


def cluster_songplays(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Run the full load, lay out the fact for two filters, and report the files that each value needs."""
    loader = StarLoader(_warehouse(spark, "cluster_songplays", warehouse))
    full_load(loader, spark, source_dir)
    cluster(loader.wh)
    return files_per_filter(loader.wh.read(SONGPLAYS.name))
