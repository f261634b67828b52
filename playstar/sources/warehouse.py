"""A folder of Parquet tables with all-or-nothing writes.

Plain Parquet has no UPDATE, DELETE or MERGE and cannot overwrite a table
that is being read.  Each table is therefore a folder of *segments*, one per
write, named ``<sequence>-<label>``:

* an append table (the fact, songs, artists, time) is the union of its
  segments;
* a snapshot table (users, the listener state, staging) is its newest
  segment;
* a drop writes a marker segment that hides everything before it.

A segment counts only once Spark's committer has written its ``_SUCCESS``
file, so a job that dies mid-write leaves nothing visible to readers and a
restarted load can tell which writes of a batch completed from the segment
labels.  The layout assumes one writer at a time.

Stored rows change by copy-on-write: :meth:`Warehouse.replace` writes the new form
of some segments beside them and then one version file that lists what the table
consists of, so readers see either all of the change or nothing.  Later segments
add to the newest version.  What no version needs any more is deleted only if this
process wrote it; the rest is listed for whoever owns the storage.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.operators.cleaning import conform
from playstar.schemas import SPECS, TableSpec

DROP_LABEL = "dropped"
DROP_MARKER = "_DROPPED"
SUCCESS = "_SUCCESS"
ROWS_MARKER = "_ROWS_"
VERSION = "_version-"

# Folders that this process has written, the only ones it may delete.
_written: set[str] = set()


class TableMissing(LookupError):
    """The table was never created or has been dropped."""


@dataclass(frozen=True)
class Segment:
    seq: int
    # The writes whose rows it holds: one, unless segments were merged.
    labels: tuple[str, ...]
    path: str
    complete: bool
    dropped: bool
    rows: int | None = None


@dataclass(frozen=True)
class Version:
    """What a table consists of, apart from segments after number ``upto``."""
    number: int = 0
    upto: int = 0
    segments: tuple[Segment, ...] = ()
    # Rows that were removed for good; numbering goes on as if they were there.
    removed: int = 0
    # Writes that the version covers without a segment of their own.
    done: tuple[str, ...] = ()


class Warehouse:
    """Tables under ``root`` on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str, specs: dict[str, TableSpec] | None = None):
        self.spark = spark
        self.root = root[:-1] if root.endswith("/") else root
        self.specs = dict(SPECS if specs is None else specs)
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._cache: dict[str, list[Segment]] = {}
        self._versions: dict[str, Version] = {}

    # ------------------------------------------------------------ listing

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def segments(self, name: str) -> list[Segment]:
        """Segments of a table in write order.

        Two glob calls per table (completion and drop markers) rather than a
        call per segment; the result is cached until this object writes.
        """
        if name in self._cache:
            return self._cache[name]
        base = self.table_path(name)
        dirs = self._glob(f"{base}/*")
        done = {p.rsplit("/", 2)[-2] for p in self._glob(f"{base}/*/{SUCCESS}")}
        dropped = {p.rsplit("/", 2)[-2] for p in self._glob(f"{base}/*/{DROP_MARKER}")}
        counted = {}
        for p in self._glob(f"{base}/*/{ROWS_MARKER}*"):
            seg_dir, marker = p.rsplit("/", 2)[-2:]
            counted[seg_dir] = int(marker[len(ROWS_MARKER):])
        out = []
        for path in dirs:
            dir_name = path.rsplit("/", 1)[-1]
            head, _, label = dir_name.partition("-")
            if not head.isdigit():
                continue
            is_drop = dir_name in dropped
            out.append(Segment(int(head), (label,), f"{base}/{dir_name}",
                               is_drop or dir_name in done, is_drop, counted.get(dir_name)))
        version = self._newest_version(name)
        later = sorted((s for s in out if s.seq > version.upto), key=lambda s: s.seq)
        self._cache[name] = [*version.segments, *later]
        return self._cache[name]

    def _newest_version(self, name: str) -> Version:
        base = self.table_path(name)
        found = max(self._glob(f"{base}/{VERSION}*"), default=None)
        if found is None:
            return self._versions.setdefault(name, Version())
        number = int(found.rsplit(VERSION, 1)[1])
        if self._versions.get(name, Version()).number != number:
            stream = self._fs.open(self._Path(found))
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            held = json.loads(text)
            self._versions[name] = Version(number, held["upto"], tuple(
                Segment(held["upto"], tuple(s["labels"]), f"{base}/{s['folder']}", True, False, s["rows"])
                for s in held["segments"]), held["removed"], tuple(held["done"]))
        return self._versions[name]

    def _glob(self, pattern: str) -> list[str]:
        found = self._fs.globStatus(self._Path(pattern))
        return [] if found is None else [str(st.getPath().toString()) for st in found]

    def live_segments(self, name: str) -> list[Segment]:
        """Complete data segments written after the last drop."""
        live: list[Segment] = []
        for seg in self.segments(name):
            if seg.dropped:
                live = []
            elif seg.complete:
                live.append(seg)
        return live

    def exists(self, name: str) -> bool:
        segs = [s for s in self.segments(name) if s.complete]
        return bool(segs) and not segs[-1].dropped

    def has_write(self, name: str, label: str) -> bool:
        """True when a complete live segment with ``label`` exists, or a version covers it."""
        live = self.live_segments(name)
        return any(label in s.labels for s in live) or label in self._basis(name).done

    # ------------------------------------------------------------ reading

    def read(self, name: str, upto_label: str | None = None) -> DataFrame:
        """Current contents of a table.

        ``upto_label`` (snapshot tables) returns the newest segment written
        before the first segment carrying that label, which is the table as
        it stood before that write.
        """
        spec = self.specs[name]
        if not self.exists(name):
            raise TableMissing(name)
        live = self.live_segments(name)
        if upto_label is not None:
            cut = next((i for i, s in enumerate(live) if upto_label in s.labels), len(live))
            live = live[:cut]
        if spec.kind == "snapshot":
            live = live[-1:]
        return self.read_segments(name, live)

    def read_segments(self, name: str, segments: Sequence[Segment]) -> DataFrame:
        """Rows of some of a table's segments."""
        schema = self.specs[name].schema
        if not segments:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[s.path for s in segments])

    def read_write(self, name: str, label: str) -> DataFrame:
        """Rows of the live segment written with ``label``, and those merged with it since."""
        return self.read_segments(name, [s for s in self.live_segments(name) if label in s.labels])

    def read_or_empty(self, name: str) -> DataFrame:
        try:
            return self.read(name)
        except TableMissing:
            return self.spark.createDataFrame([], self.specs[name].schema)

    def count(self, name: str) -> int:
        """Row count; from the segments' recorded counts when every live
        segment has one, else by a Spark count."""
        if not self.exists(name):
            return 0
        live = self.current_segments(name)
        if all(s.rows is not None for s in live):
            return sum(s.rows for s in live)
        return self.read(name).count()

    def current_segments(self, name: str) -> list[Segment]:
        """The segments that hold the table's present rows."""
        live = self.live_segments(name)
        return live[-1:] if self.specs[name].kind == "snapshot" else live

    def changes(self, name: str) -> int:
        """How often stored rows of the table were changed."""
        self.segments(name)
        return self._versions[name].number

    def ever_stored(self, name: str) -> int:
        """Row count of an append table with the rows that were removed from it since."""
        return self.count(name) + self._basis(name).removed

    def _basis(self, name: str) -> Version:
        """The version that the present rows build on; none after a drop."""
        dropped = any(s.dropped for s in self.segments(name))
        return Version() if dropped else self._versions[name]

    # ------------------------------------------------------------ writing

    def _next_path(self, name: str, label: str) -> str:
        segs = self.segments(name)
        seq = max((s.seq for s in segs), default=0)
        seq = max(seq, self._versions[name].upto) + 1
        return f"{self.table_path(name)}/{seq:08d}-{label}"

    def write(self, name: str, df: DataFrame, label: str = "w",
              sort_keys: Sequence[str] | None = None, rows: int | None = None) -> str:
        """Write ``df`` as a new segment (an append, or a new snapshot).

        With ``sort_keys`` the rows are range-partitioned and sorted on them
        so each file covers one key range and readers can skip files.
        ``rows``, when the caller knows it, is recorded with the segment so
        later counts need no Spark job.
        """
        spec = self.specs[name]
        out = conform(df, spec.schema)
        if sort_keys:
            out = out.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        path = self._next_path(name, label)
        self._cache.pop(name, None)
        _written.add(path)
        out.write.mode("errorifexists").parquet(path)
        if rows is not None:
            self._fs.create(self._Path(f"{path}/{ROWS_MARKER}{rows}")).close()
        return path

    def create(self, name: str) -> None:
        """Create the table empty with its declared schema unless it exists."""
        if not self.exists(name):
            empty = self.spark.createDataFrame([], self.specs[name].schema)
            self.write(name, empty, "created")

    def drop(self, name: str) -> None:
        """Drop the table if it exists, whatever it holds."""
        if self.exists(name):
            path = self._next_path(name, DROP_LABEL)
            self._cache.pop(name, None)
            _written.add(path)
            self._fs.mkdirs(self._Path(path))
            self._fs.create(self._Path(f"{path}/{DROP_MARKER}")).close()

    # ------------------------------------------------------------ changing stored rows

    def replace(self, name: str, changes: Iterable[tuple[Sequence[Segment], DataFrame]], removed: int = 0,
                check: Callable[[DataFrame, DataFrame], None] | None = None) -> None:
        """Put new rows in the place of live segments, for all readers at once.

        Each change names the segments it replaces and all rows that they hold from now
        on.  ``removed`` is how many rows are gone for good.  ``check`` gets the old and the
        written rows of each change, and may raise before readers see anything.
        """
        self._publish(name, self._with_changes(name, changes, check), removed)

    def withdraw(self, name: str, label: str, changes: Iterable[tuple[Sequence[Segment], DataFrame]] = (),
                 moved: DataFrame | None = None, removed: int = 0) -> None:
        """Undo the write ``label``: segments of its own go, and it counts as not done.

        ``changes`` are as for :meth:`replace`, for segments that stay in another form.
        ``moved`` are rows that other writes account for from now on, each named in the
        column ``_batch``.
        """
        kept = self._with_changes(name, changes)
        known = set(self.live_segments(name))
        held = [replace(s, labels=tuple(n for n in s.labels if n != label)) for s in kept
                if s not in known or s.labels != (label,)]
        if moved is not None:
            held += self._written_parts(self._rewrite(name, moved, part="_batch"))
        self._publish(name, held, removed, undone=label)

    def _with_changes(self, name: str, changes: Iterable[tuple[Sequence[Segment], DataFrame]],
                      check: Callable[[DataFrame, DataFrame], None] | None = None) -> list[Segment]:
        """The table's live segments with some of them written anew."""
        held = self.live_segments(name)
        for old, rows in changes:
            path = self._rewrite(name, rows)
            labels = tuple(dict.fromkeys(label for s in old for label in s.labels))
            new = Segment(0, labels, path, True, False)
            written = self.read_segments(name, [new])
            if check:
                check(self.read_segments(name, old), written)
            at = held.index(old[0])
            held = [s for s in held if s not in old]
            held.insert(at, replace(new, rows=written.count()))
        return held

    def replace_parts(self, name: str, rows: DataFrame, column: str, values: Iterable, label: str | None = None,
                      undone: str | None = None) -> None:
        """Replace the rows of a table that is kept in parts, one for each value of ``column``.

        All of the table's rows with one of ``values`` make way for ``rows``; other parts
        aren't read or written.  ``label`` counts as a completed write from then on, and
        ``undone`` no longer does.
        """
        new = {str(value) for value in values}
        path = self._rewrite(name, rows, part=column)
        held = [s for s in self.live_segments(name) if not new & set(s.labels)]
        self._publish(name, held + (self._written_parts(path) if new else []), done=label, undone=undone)

    def _written_parts(self, path: str) -> list[Segment]:
        """One segment for each part that a rewrite has stored."""
        return [Segment(0, (folder.rsplit("=", 1)[1],), f"{path}/{folder.rsplit('/', 1)[1]}", True, False)
                for folder in self._glob(f"{path}/_part=*")]

    def _rewrite(self, name: str, rows: DataFrame, part: str | None = None) -> str:
        path = f"{self.table_path(name)}/rewritten-{uuid.uuid4().hex}"
        _written.add(path)
        schema = self.specs[name].schema
        if part:
            parts = T.StructType([*schema.fields, T.StructField("_part", T.StringType())])
            conform(rows.withColumn("_part", F.col(part).cast("string")), parts).write.partitionBy(
                "_part").parquet(path)
        else:
            conform(rows, schema).write.parquet(path)
        return path

    def _publish(self, name: str, held: Sequence[Segment], removed: int = 0, done: str | None = None,
                 undone: str | None = None) -> None:
        """Make ``held`` the table's content by one new version file."""
        base = self.table_path(name)
        upto = max((s.seq for s in self.segments(name)), default=0)
        last, basis = self._versions[name], self._basis(name)
        text = json.dumps({
            "upto": max(upto, last.upto), "removed": basis.removed + removed,
            "done": [*(n for n in basis.done if n != undone), *([done] if done else [])],
            "segments": [{"folder": s.path[len(base) + 1:], "labels": s.labels, "rows": s.rows} for s in held]})
        # Readers look for whole version files only; a rename makes it one.
        draft, final = (self._Path(f"{base}/{head}{last.number + 1:08d}") for head in ("_draft-", VERSION))
        stream = self._fs.create(draft)
        stream.write(bytearray(text.encode()))
        stream.close()
        if not self._fs.rename(draft, final):
            raise RuntimeError(f"{name}: another writer has changed the table")
        self._cache.pop(name, None)

    def data_files(self, name: str) -> int:
        """Number of data files under the table's folder, outdated ones included."""
        base = self.table_path(name)
        return sum(len(self._glob(f"{base}/{depth}/part-*")) for depth in ("*", "*/*"))

    def segment_files(self, segment: Segment) -> int:
        return len(self._glob(f"{segment.path}/part-*"))

    def stored_bytes(self, segment: Segment) -> int:
        return self._fs.getContentSummary(self._Path(segment.path)).getLength()

    def remove_outdated(self, name: str) -> list[str]:
        """Delete what the table's present rows don't need, if this process wrote it.

        Returns the other outdated folders, which are left to the owner of the storage.
        The table keeps its present state only, so no batch may be half loaded.
        """
        current = self.current_segments(name)
        if len(current) < len(self.live_segments(name)):
            labels = tuple(dict.fromkeys(label for s in self.live_segments(name) for label in s.labels))
            self._publish(name, [Segment(0, labels, current[0].path, True, False, current[0].rows)])
        elif any(s.seq > self._versions[name].upto for s in self.segments(name)):
            self._publish(name, current)
        needed = {s.path for s in self.current_segments(name)}
        left = []
        base = self.table_path(name)
        for depth in ("*", "rewritten-*/_part=*"):
            for found in self._glob(f"{base}/{depth}"):
                path = "/".join([base, *found.split("/")[-1 - depth.count("/"):]])
                parts = path[len(base) + 1:]
                if parts.startswith("_") or any(n == path or n.startswith(f"{path}/") for n in needed):
                    continue
                if path in _written or path.rsplit("/", 1)[0] in _written:
                    self._fs.delete(self._Path(path), True)
                else:
                    left.append(path)
        self._cache.pop(name, None)
        return left
