"""Warehouse loads: staging, dimensions, the fact and time, full and
incremental (daily) runs, restart after a failure, and the schema reset.

Every write is one segment of a :class:`~playstar.sources.warehouse.Warehouse`
table labelled with its batch, so a restarted run skips the writes that
already completed and redoes only the rest.  Loads are idempotent: new keys
are found by anti-joins against what is stored, and the fact's numbering
continues from the stored row count.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.functions.timecols import from_epoch_ms
from playstar.operators.checks import (
    ConstraintViolation, assert_no_violations, check_constraints, guard_rules, run_guarded,
)
from playstar.plans import star
from playstar.plans.staging import clean_logs, clean_page, clean_songs, validate_user_ids
from playstar.schemas import (
    ALL_TABLES, ARTISTS, ERASED_LISTENERS, LISTENER_STATE, PLAY_PAGE, SONGPLAYS, SONGS, STAGING_LOGS,
    STAGING_SONGS, TIME, UNMATCHED_PLAYS, USERS,
)
from playstar.session import ensure_checkpoint_dir, new_run_dir
from playstar.sources.inputs import read_input
from playstar.sources.warehouse import Warehouse

# Segment labels: seeding before any batch, and the single batch of a full load.
# Every other load is a batch of its own: a new label unless the caller repeats
# one to resume it.  The loads add only what is not stored yet.
INITIAL = "initial"
FULL = "full"
# Staged bytes per partition while plays are numbered.
NUMBERED_BYTES = 4 << 20


def new_batch() -> str:
    """A label that no earlier batch has."""
    return f"load-{uuid.uuid4().hex}"


def file_batch(name: str) -> str:
    """The label of a source file's batch, the same whenever the file is seen."""
    digest = hashlib.sha256(name.encode()).hexdigest()[:16]
    return f"file-{re.sub('[^A-Za-z0-9.]+', '_', name.rsplit('/', 1)[-1])}-{digest}"


def file_batch_of(name: Column) -> Column:
    """:func:`file_batch` for a column of file names."""
    last = F.regexp_replace(F.substring_index(name, "/", -1), "[^A-Za-z0-9.]+", "_")
    return F.concat(F.lit("file-"), last, F.lit("-"), F.left(F.sha2(name.cast("binary"), 256), F.lit(16)))


class LoadInterrupted(RuntimeError):
    """Raised by the ``stop_after`` hook to simulate a crash between writes."""


def time_bounds(rows: DataFrame, col: str) -> tuple:
    """(smallest, largest) zone-less timestamp of ``col`` in ``rows``."""
    lo, hi = rows.agg(F.min(col), F.max(col)).first()
    return lo, hi


def in_bounds(stored: DataFrame, col: str, bounds: tuple) -> DataFrame:
    """``stored`` rows whose ``col`` lies within ``bounds``, as a filter
    Parquet can skip files with."""
    lo, hi = bounds
    if lo is None:
        return stored.where(F.lit(False))
    # Zone-less bounds are passed as text so no time zone touches them.
    return stored.where(F.col(col).between(F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz"),
                                           F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz")))


def run_concurrently(steps: list[Callable[[], None]]) -> None:
    """Run independent load steps from separate driver threads; re-raise the
    first failure after all have finished."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]


class StarLoader:
    """Runs the load steps against one warehouse.

    ``sorted_writes`` stores every star table range-partitioned and sorted by
    its sort key.  ``stop_after`` is a ``(label, table)`` pair; the loader
    raises :class:`LoadInterrupted` right after that write.  ``keep_unmatched``
    also stores what plays without a song were looked up by, for a later search.
    """

    def __init__(self, wh: Warehouse, sorted_writes: bool = False,
                 stop_after: tuple[str, str] | None = None, keep_unmatched: bool = False):
        self.wh = wh
        self.sorted_writes = sorted_writes
        self.keep_unmatched = keep_unmatched
        self.stop_after = stop_after
        # Event-time range of each batch's plays, kept for the time load.
        self._bounds: dict[str, tuple] = {}
        # Segments of songs and artists that are in the lookup of songs, and its folders.
        self._sought_in: tuple[set[str], set[str]] = (set(), set())
        self._sought: list[str] = []

    # ------------------------------------------------------------ helpers

    def _write(self, name: str, df: DataFrame, label: str, checked: bool = False,
               rows: int | None = None) -> None:
        """Write one segment; with ``checked`` the table's required-column and
        length rules are enforced inside the write job itself."""
        spec = self.wh.specs[name]
        keys = spec.sort_keys if self.sorted_writes else None
        if checked:
            guarded = guard_rules(df, [c for c in spec.required if c in df.columns], spec.max_lengths)
            run_guarded(lambda: self.wh.write(name, guarded, label, sort_keys=keys or None,
                                              rows=rows), f"{name} load")
        else:
            self.wh.write(name, df, label, sort_keys=keys or None, rows=rows)
        if self.stop_after == (label, name):
            raise LoadInterrupted(f"stopped after {name} of {label}")

    def _done(self, name: str, label: str) -> bool:
        return self.wh.has_write(name, label)

    def known(self, rows: DataFrame, user_id: str = "user_id") -> DataFrame:
        """``rows`` without those of erased listeners."""
        if not self.wh.exists(ERASED_LISTENERS.name):
            return rows
        erased = self.wh.read(ERASED_LISTENERS.name).select(F.col("user_id").alias("_erased")).distinct()
        return rows.join(erased, F.col(user_id) == F.col("_erased"), "left_anti")

    def write_once(self, name: str, df: DataFrame, label: str) -> None:
        """Write one segment unless this batch has written it already."""
        if not self._done(name, label):
            self._write(name, df, label)

    # ------------------------------------------------------------ steps

    def reset(self) -> None:
        """Drop every table, then create each empty, dimensions before the fact."""
        for spec in ALL_TABLES:
            self.wh.drop(spec.name)
        for spec in ALL_TABLES:
            self.wh.create(spec.name)

    def stage(self, raw_logs: DataFrame | None, raw_songs: DataFrame | None, label: str) -> None:
        """Write the staging tables holding this batch only."""
        if raw_logs is not None and not self._done(STAGING_LOGS.name, label):
            self._write(STAGING_LOGS.name, self.known(clean_logs(raw_logs), "userId"), label)
        if raw_songs is not None and not self._done(STAGING_SONGS.name, label):
            self._write(STAGING_SONGS.name, clean_songs(raw_songs), label)

    def init_state(self, state: DataFrame) -> None:
        """Users and state before the first load, from earlier loads' rows."""
        if not self._done(LISTENER_STATE.name, INITIAL):
            self._write(LISTENER_STATE.name, star.compact_state(self.known(state)), INITIAL)
        if not self._done(USERS.name, INITIAL):
            users = star.compact_state(self.wh.read(LISTENER_STATE.name)).select(*star.USER_COLUMNS)
            self._write(USERS.name, users, INITIAL)

    def check_listeners(self, logs: DataFrame, state: DataFrame, page: str | None = PLAY_PAGE) -> None:
        """Stop before any write if a user row is too long, also one that newer rows would hide."""
        rows = star.user_rows(logs, page).select(*USERS.max_lengths).unionByName(state.select(*USERS.max_lengths))
        assert_no_violations(check_constraints(rows, [], USERS.max_lengths), "users load")

    def load_songs(self, catalog: DataFrame, label: str) -> None:
        if not self._done(SONGS.name, label):
            self._write(SONGS.name, star.insert_new_songs(self.wh.read_or_empty(SONGS.name), catalog),
                        label)

    def load_artists(self, catalog: DataFrame, label: str) -> None:
        if not self._done(ARTISTS.name, label):
            stored = self.wh.read_or_empty(ARTISTS.name)
            self._write(ARTISTS.name, star.insert_new_artists(stored, catalog), label)

    def load_users(self, logs: DataFrame, label: str, page: str | None = PLAY_PAGE) -> None:
        if self._done(USERS.name, label) and self._done(LISTENER_STATE.name, label):
            return
        before = self.wh.read(USERS.name, upto_label=label)
        state = self.wh.read(LISTENER_STATE.name, upto_label=label)
        # Both tables are written from the new state, so it is kept until they are.
        new_state = star.newer_state(state, self.known(star.user_rows(logs, page))).persist()
        try:
            if not self._done(USERS.name, label):
                self._write(USERS.name, star.updated_users(before, new_state), label, checked=True)
            if not self._done(LISTENER_STATE.name, label):
                self._write(LISTENER_STATE.name, new_state, label)
        finally:
            new_state.unpersist()

    def sought_songs(self) -> DataFrame:
        """The stored songs by what plays name them by.

        Kept in files of its own for the next batches.  Songs and artists that were loaded
        since are added to it; it is built anew only after stored ones have changed.
        """
        names = SONGS.name, ARTISTS.name
        live = [{s.path: s for s in self.wh.live_segments(name)} for name in names]
        if any(old - new.keys() for old, new in zip(self._sought_in, live)):
            self._sought_in, self._sought = (set(), set()), []
        read = lambda i, paths: self.wh.read_segments(names[i], [live[i][path] for path in live[i] if path in paths])
        old_songs = self._sought_in[0]
        new_songs, new_artists = (live[i].keys() - self._sought_in[i] for i in (0, 1))
        added = []
        if new_songs:
            added.append(star.match_candidates(read(0, new_songs), read(1, live[1])))
        if old_songs and new_artists:
            added.append(star.match_candidates(read(0, old_songs), read(1, new_artists)))
        if added:
            folder = f"{ensure_checkpoint_dir(self.wh.spark)}/sought-{uuid.uuid4().hex}"
            star.sought_songs(reduce(DataFrame.unionByName, added)).write.parquet(folder)
            self._sought.append(folder)
        self._sought_in = tuple(set(segments) for segments in live)
        if not self._sought:
            return star.sought_songs(star.match_candidates(read(0, ()), read(1, ())))
        found = self.wh.spark.read.parquet(*self._sought)
        return found if len(self._sought) == 1 else star.sought_songs(found)

    def load_songplays(self, logs: DataFrame, label: str, page: str | None = PLAY_PAGE,
                       arrival: tuple[str, ...] = ()) -> None:
        if self._done(SONGPLAYS.name, label):
            return
        stored = self.wh.read_or_empty(SONGPLAYS.name)
        stored_rows = self.wh.ever_stored(SONGPLAYS.name)
        logs = self.known(logs, "userId")
        rows = star.fact_rows_from(logs, self.sought_songs(), page, arrival,
                                   also=star.SOUGHT if self.keep_unmatched else ())
        if stored_rows:
            # Only stored plays inside the batch's event-time range can share
            # a key with it; the range comes from a scan of the batch's event
            # times and reaches the fact's Parquet scan as a filter, so a
            # daily batch does not read the whole fact.
            if label not in self._bounds:
                times = star.play_events(logs, page).select(from_epoch_ms("ts").alias("start_time"))
                self._bounds[label] = time_bounds(times, "start_time")
            rows = star.new_fact_rows(rows, in_bounds(stored, "start_time", self._bounds[label]))
        staged = [s for s in self.wh.live_segments(STAGING_LOGS.name) if label in s.labels]
        parts = 1 + sum(map(self.wh.stored_bytes, staged)) // NUMBERED_BYTES if staged else None
        numbered, total = star.numbered_fact_rows(rows, start=stored_rows + 1, num_partitions=parts)
        if self.keep_unmatched:
            sought = numbered.where("song_id IS NULL")
            for name in star.SOUGHT:
                sought = sought.where(F.col(name).isNotNull())
            self.write_once(UNMATCHED_PLAYS.name, sought, label)
        self._write(SONGPLAYS.name, numbered, label, checked=True, rows=total)

    def load_time(self, label: str) -> None:
        """Derive new start times from the stored fact, not from staging, so
        a run that stopped between the fact and time writes is repaired."""
        if self._done(TIME.name, label):
            return
        # Batches that stored plays without their times, this one among them.
        batches = {batch: None for s in self.wh.live_segments(SONGPLAYS.name) for batch in s.labels}
        late = [batch for batch in batches if batch != label and not self._done(TIME.name, batch)]
        fact = self.wh.read(SONGPLAYS.name) if late else self.wh.read_write(SONGPLAYS.name, label)
        stored = self.wh.read_or_empty(TIME.name)
        if self.wh.exists(TIME.name) and self.wh.live_segments(TIME.name):
            # The batch's plays lie within the range found for its fact load
            # (when this run computed it); otherwise measure the stored rows.
            bounds = None if late else self._bounds.get(label)
            stored = in_bounds(stored, "start_time", bounds or time_bounds(fact, "start_time"))
        self._write(TIME.name, star.insert_new_times(stored, fact), label)
        for batch in late:  # their times are stored now, so the next load needn't look again
            self._write(TIME.name, stored.limit(0), batch, rows=0)

    def load_batch(self, raw_logs: DataFrame, label: str, page: str | None = PLAY_PAGE) -> None:
        """Stage one log batch, then users, the fact and time.

        Users (with their state) and the fact (then time) do not depend on
        each other, so the two chains are submitted from two driver threads
        and their Spark jobs share the cluster.
        """
        self.stage(raw_logs, None, label)
        # The newest staged rows may be another batch's if this one was stopped before.
        logs = self.wh.read_write(STAGING_LOGS.name, label)
        self.measure(logs, label, page)

        def fact_then_time() -> None:
            self.load_songplays(logs, label, page)
            self.load_time(label)

        run_concurrently([lambda: self.load_users(logs, label, page), fact_then_time])

    def measure(self, logs: DataFrame, label: str, page: str | None) -> None:
        """Find the batch's event-time range and stop if a user row is too long, in one pass."""
        plays = star.play_events(logs, page)
        too_long = [F.count_if(F.char_length(name) > limit) for name, limit in USERS.max_lengths.items()]
        low, high, *wrong = plays.agg(F.min(from_epoch_ms("ts")), F.max(from_epoch_ms("ts")), *too_long).first()
        if any(wrong):
            raise ConstraintViolation(f"users load rejected: too long: {dict(zip(USERS.max_lengths, wrong))}")
        self._bounds[label] = low, high

    def row_counts(self, names: list[str]) -> DataFrame:
        """One row per table with its row count (one small job per table)."""
        rows = [(n, self.wh.count(n)) for n in names]
        return self.wh.spark.createDataFrame(rows, "table_name string, row_count bigint")


# ---------------------------------------------------------------- jobs

def _warehouse(spark: SparkSession, label: str, root: str | None) -> Warehouse:
    return Warehouse(spark, root or new_run_dir(spark, label))


def _dimensions(loader: StarLoader, spark: SparkSession, source_dir: str, batch: str) -> None:
    catalog = clean_songs(read_input(spark, source_dir, "song_records"))
    loader.load_songs(catalog, batch)
    loader.load_artists(catalog, batch)


def build_songs(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                batch: str | None = None) -> DataFrame:
    """Load the songs dimension from the cleaned catalogue (new ids only)."""
    loader = StarLoader(_warehouse(spark, "build_songs", warehouse))
    loader.load_songs(clean_songs(read_input(spark, source_dir, "song_records")), batch or new_batch())
    return loader.wh.read(SONGS.name)


def build_artists(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                  batch: str | None = None) -> DataFrame:
    """Load the artists dimension from the cleaned catalogue (new ids only)."""
    loader = StarLoader(_warehouse(spark, "build_artists", warehouse))
    loader.load_artists(clean_songs(read_input(spark, source_dir, "song_records")), batch or new_batch())
    return loader.wh.read(ARTISTS.name)


def build_songplays(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                    batch: str | None = None) -> DataFrame:
    """Load songs and artists, then the songplays fact from play events."""
    loader = StarLoader(_warehouse(spark, "build_songplays", warehouse))
    batch = batch or new_batch()
    _dimensions(loader, spark, source_dir, batch)
    raw = read_input(spark, source_dir, "log_events")
    validate_user_ids(raw)
    loader.load_songplays(clean_page(raw, PLAY_PAGE), batch)
    return loader.wh.read(SONGPLAYS.name)


def build_users(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                batch: str | None = None) -> DataFrame:
    """Load the users dimension from play events merged with the kept state."""
    loader = StarLoader(_warehouse(spark, "build_users", warehouse))
    raw, state = read_input(spark, source_dir, "log_events"), read_input(spark, source_dir, "listener_state")
    validate_user_ids(raw)
    loader.check_listeners(clean_page(raw, PLAY_PAGE), state)
    loader.init_state(state)
    loader.load_users(clean_page(raw, PLAY_PAGE), batch or new_batch())
    return loader.wh.read(USERS.name)


def build_time(spark: SparkSession, source_dir: str, warehouse: str | None = None,
               batch: str | None = None) -> DataFrame:
    """Load the fact, then the time dimension from the stored fact."""
    loader = StarLoader(_warehouse(spark, "build_time", warehouse))
    batch = batch or new_batch()
    _dimensions(loader, spark, source_dir, batch)
    raw = read_input(spark, source_dir, "log_events")
    validate_user_ids(raw)
    loader.load_songplays(clean_page(raw, PLAY_PAGE), batch)
    loader.load_time(batch)
    return loader.wh.read(TIME.name)


def build_star_all_events(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                          batch: str | None = None) -> DataFrame:
    """Variant load: fact, users and time from every cleaned event, whatever
    its page.  Returns the fact; users and time are written alongside."""
    loader = StarLoader(_warehouse(spark, "build_star_all_events", warehouse))
    batch = batch or new_batch()
    logs = clean_logs(read_input(spark, source_dir, "log_events"))
    state = read_input(spark, source_dir, "listener_state")
    loader.check_listeners(logs, state, page=None)
    _dimensions(loader, spark, source_dir, batch)
    loader.init_state(state)
    loader.load_users(logs, batch, page=None)
    loader.load_songplays(logs, batch, page=None)
    loader.load_time(batch)
    return loader.wh.read(SONGPLAYS.name)


def reset_warehouse(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Drop all eight tables and create each empty with its declared schema.

    The warehouse is first seeded with the kept listener state so the reset
    has something to clear.
    """
    loader = StarLoader(_warehouse(spark, "reset_warehouse", warehouse))
    loader.init_state(read_input(spark, source_dir, "listener_state"))
    loader.reset()
    return loader.row_counts([s.name for s in ALL_TABLES])


def run_full_load(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                  sorted_writes: bool = True) -> DataFrame:
    """Stage both inputs, then users, songs, artists, songplays and time on
    empty tables; report each table's row count."""
    loader = StarLoader(_warehouse(spark, "run_full_load", warehouse), sorted_writes=sorted_writes)
    full_load(loader, spark, source_dir)
    return loader.row_counts(["staging_logs", "staging_songs", "users", "songs", "artists",
                              "songplays", "time"])


def full_load(loader: StarLoader, spark: SparkSession, source_dir: str) -> None:
    raw, state = read_input(spark, source_dir, "log_events"), read_input(spark, source_dir, "listener_state")
    loader.check_listeners(clean_page(raw, PLAY_PAGE), state)
    loader.reset()
    loader.init_state(state)
    loader.stage(raw,
                 read_input(spark, source_dir, "song_records"), INITIAL)
    logs = loader.wh.read(STAGING_LOGS.name)
    catalog = loader.wh.read(STAGING_SONGS.name)
    # Written in the documented order: users, songs, artists, songplays, time.
    loader.load_users(logs, FULL)
    loader.load_songs(catalog, FULL)
    loader.load_artists(catalog, FULL)
    loader.load_songplays(logs, FULL)
    loader.load_time(FULL)


def source_files(raw_logs: DataFrame) -> list[str]:
    """Distinct source file names in ascending order (one per daily batch)."""
    return [r[0] for r in raw_logs.select("src_file").distinct().orderBy("src_file").collect()]


def daily_load(loader: StarLoader, spark: SparkSession, source_dir: str,
               on_batch: Callable[[str], None] | None = None) -> None:
    """New songs and artists, then one batch per source file not loaded yet, in name order."""
    _dimensions(loader, spark, source_dir, new_batch())
    loader.init_state(read_input(spark, source_dir, "listener_state"))
    raw = read_input(spark, source_dir, "log_events")
    for name in source_files(raw):
        label = file_batch(name)
        loader.load_batch(raw.where(F.col("src_file") == F.lit(name)), label)
        if on_batch:
            on_batch(label)


def load_daily_batches(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the log one source file at a time on top of earlier batches;
    returns the final fact."""
    loader = StarLoader(_warehouse(spark, "load_daily_batches", warehouse))
    daily_load(loader, spark, source_dir)
    return loader.wh.read(SONGPLAYS.name)


def resume_after_failure(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                         stop_batch: int | None = None, stop_table: str = "songplays") -> DataFrame:
    """Run the daily load, stop it right after one table write of one batch
    (by default the fact write of the middle batch), restart it, and return
    the final fact, which equals that of an uninterrupted run."""
    wh = _warehouse(spark, "resume_after_failure", warehouse)
    raw = read_input(spark, source_dir, "log_events")
    files = source_files(raw)
    batch = stop_batch if stop_batch is not None else max(1, (len(files) + 1) // 2)
    first = StarLoader(wh, stop_after=(file_batch(files[batch - 1]) if files else "", stop_table))
    try:
        daily_load(first, spark, source_dir)
    except LoadInterrupted:
        pass
    daily_load(StarLoader(wh), spark, source_dir)
    return wh.read(SONGPLAYS.name)


def sorted_layout(wh: Warehouse, names: list[str]) -> DataFrame:
    """Per stored table: its sort key, files, rows and whether the files'
    key ranges are disjoint, i.e. a reader filtering on the key can skip
    every file but the ones whose range holds the value."""
    from pyspark.sql import Window

    parts = []
    for name in names:
        key = wh.specs[name].sort_keys[0]
        per_file = (wh.read(name).groupBy(F.col("_metadata.file_path").alias("file"))
                    .agg(F.min(key).cast("string").alias("lo"),
                         F.max(key).cast("string").alias("hi"),
                         F.count(F.lit(1)).alias("rows"),
                         F.min(key).alias("_lo"), F.max(key).alias("_hi")))
        ordered = per_file.withColumn(
            "_prev_hi", F.lag("_hi").over(Window.orderBy("_lo", "file")))
        parts.append(ordered.agg(
            F.lit(name).alias("table_name"), F.lit(key).alias("sort_key"),
            F.count(F.lit(1)).alias("files"), F.sum("rows").cast("long").alias("rows"),
            F.min("lo").alias("min_key"), F.max("hi").alias("max_key"),
            F.coalesce(F.min(F.col("_prev_hi").isNull() | (F.col("_prev_hi") < F.col("_lo"))),
                       F.lit(True)).alias("ranges_disjoint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_sorted_tables(spark: SparkSession, source_dir: str, warehouse: str | None = None
                        ) -> DataFrame:
    """Run the full load storing every star table range-partitioned and
    sorted by its sort key, and report each table's file layout."""
    loader = StarLoader(_warehouse(spark, "write_sorted_tables", warehouse), sorted_writes=True)
    full_load(loader, spark, source_dir)
    return sorted_layout(loader.wh, ["songplays", "users", "songs", "artists", "time"])
