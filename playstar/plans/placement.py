"""Storage of the star in which joining its tables moves no rows of the fact."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.plans.load import StarLoader, _warehouse, full_load
from playstar.plans.upkeep import FILE_BYTES
from playstar.schemas import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from playstar.sources.warehouse import Warehouse

FEWEST_PLACES = 8
# Per dimension: its key in the fact, and the names of its attributes in the joined star.
ATTRIBUTES = {
    USERS.name: ("user_id", {"first_name": "first_name", "last_name": "last_name", "gender": "gender"}),
    SONGS.name: ("song_id", {"title": "title", "year": "release_year", "duration": "duration"}),
    ARTISTS.name: ("artist_id", {"name": "artist_name", "location": "artist_location"}),
    TIME.name: ("start_time", {name: name for name in ("hour", "day", "week", "month", "year", "weekday")}),
}


def colocate(wh: Warehouse, places: int | None = None) -> dict[str, str]:
    """Store the fact in buckets and, in each, the dimension rows that its plays refer to.

    A full copy of every dimension on every node stops working once dimensions are large;
    here a song is stored only where it is played.  Plays are dealt by listener and session,
    so neither a busy listener nor a popular song makes a large bucket.  Returns the catalog
    name of each stored table.
    """
    spark, run = wh.spark, uuid.uuid4().hex
    fact = wh.read(SONGPLAYS.name)
    if places is None:
        size = sum(map(wh.stored_bytes, wh.current_segments(SONGPLAYS.name)))
        places = max(FEWEST_PLACES, math.ceil(size / FILE_BYTES))
    # The smallest number that Spark puts in each bucket, so that every bucket is one place.
    numbers = spark.range(places * (20 + places.bit_length())).select(F.col("id").cast("int").alias("n"))
    chosen = [r.n for r in numbers.groupBy(F.expr(f"pmod(hash(n), {places})").alias("b")).agg(
        F.min("n").alias("n")).orderBy("b").collect()]
    at = F.expr(f"pmod(xxhash64(user_id, session_id), {len(chosen)})").cast("int")

    def store(name: str, rows: DataFrame) -> str:
        table = f"{name}_{run}"
        rows.repartition(places, "place").write.bucketBy(places, "place").option(
            "path", f"{wh.root}/colocated-{run}/{name}").saveAsTable(table)
        return table

    tables = {SONGPLAYS.name: store(SONGPLAYS.name, fact.withColumn("place", F.get(F.lit(chosen), at)))}
    placed = spark.table(tables[SONGPLAYS.name])
    for name, (key, _) in ATTRIBUTES.items():
        wanted = placed.select("place", key).where(F.col(key).isNotNull()).distinct()
        tables[name] = store(name, wanted.join(wh.read(name), key))
    return tables


def joined_star(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Every play with the attributes of all dimensions, joined within buckets.

    Buckets are of the place alone, while the joins have a second key.  Spark uses such
    buckets only with the setting below, which it reads when the result is used, so it
    stays set in the session.
    """
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    plays = spark.table(tables[SONGPLAYS.name])
    for name, (key, attributes) in ATTRIBUTES.items():
        rows = spark.table(tables[name]).select("place", key, *[F.col(c).alias(new) for c, new in attributes.items()])
        plays = plays.join(rows, ["place", key], "left")
    return plays.select(*SONGPLAYS.columns, *[new for _, names in ATTRIBUTES.values() for new in names.values()])


def colocate_star_tables(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Run the full load, store its tables side by side, and join them where they are."""
    loader = StarLoader(_warehouse(spark, "colocate_star_tables", warehouse))
    full_load(loader, spark, source_dir)
    return joined_star(spark, colocate(loader.wh))
