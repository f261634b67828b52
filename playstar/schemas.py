"""Table specs of the listening-history star schema.

Each spec holds the column types, the primary/unique keys, the columns that
must not be NULL, the character limits and the sort key used when the table
is stored.  Only this module and ``plans`` know about music.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


_TYPES = {
    "STRING": T.StringType(), "DOUBLE": T.DoubleType(), "INT": T.IntegerType(),
    "BIGINT": T.LongType(), "DECIMAL(38,0)": T.DecimalType(38, 0),
    "TIMESTAMP_NTZ": T.TimestampNTZType(), "DATE": T.DateType(), "BOOLEAN": T.BooleanType(),
}


def _schema(columns: str) -> T.StructType:
    """Schema from a "name TYPE, name TYPE" list of the simple types above
    (no session needed, unlike ``StructType.fromDDL``)."""
    fields = []
    for part in columns.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    keys: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    sort_keys: tuple[str, ...] = ()
    # "snapshot": each write replaces the table; "append": writes add rows.
    kind: str = "append"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# Raw log columns as delivered by the app (every column nullable).
LOG_DDL = (
    "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession STRING, "
    "lastName STRING, length DOUBLE, level STRING, location STRING, method STRING, page STRING, "
    "registration DOUBLE, sessionId INT, song STRING, status STRING, ts BIGINT, userAgent STRING, "
    "userId INT"
)
SONG_DDL = (
    "artist_id STRING, artist_latitude DOUBLE, artist_location STRING, artist_longitude DOUBLE, "
    "artist_name STRING, duration DOUBLE, num_songs INT, song_id STRING, title STRING, year INT"
)

STAGING_LOGS = TableSpec("staging_logs", _schema(LOG_DDL), kind="snapshot")
STAGING_SONGS = TableSpec("staging_songs", _schema(SONG_DDL), kind="snapshot")

SONGPLAYS = TableSpec(
    "songplays",
    _schema(
        "songplay_id DECIMAL(38,0), start_time TIMESTAMP_NTZ, user_id INT, level STRING, "
        "song_id STRING, artist_id STRING, session_id INT, location STRING, user_agent STRING"
    ),
    keys=("songplay_id",),
    unique=("start_time", "user_id", "session_id"),
    required=("start_time", "user_id", "level", "session_id", "location", "user_agent"),
    max_lengths={"level": 4},
    sort_keys=("songplay_id",),
)
USERS = TableSpec(
    "users",
    _schema("user_id INT, first_name STRING, last_name STRING, gender STRING, level STRING"),
    keys=("user_id",),
    required=("user_id",),
    max_lengths={"gender": 1, "level": 4},
    sort_keys=("user_id",),
    kind="snapshot",
)
SONGS = TableSpec(
    "songs",
    _schema("song_id STRING, title STRING, artist_id STRING, year INT, duration DOUBLE"),
    keys=("song_id",),
    sort_keys=("song_id",),
)
ARTISTS = TableSpec(
    "artists",
    _schema("artist_id STRING, name STRING, location STRING, latitude DOUBLE, longitude DOUBLE"),
    keys=("artist_id",),
    sort_keys=("artist_id",),
)
TIME = TableSpec(
    "time",
    _schema(
        "start_time TIMESTAMP_NTZ, hour INT, day INT, week INT, month INT, year INT, weekday INT"
    ),
    keys=("start_time",),
    sort_keys=("start_time",),
)
# Raw lines that could not load in the newest batch.
BAD_LINES = TableSpec("bad_lines", _schema("path STRING, line_no INT, reason STRING"), kind="snapshot")
# Per-user state kept between loads: the users columns plus the event time
# (epoch milliseconds) of the row.
LISTENER_STATE = TableSpec(
    "listener_state",
    _schema(
        "user_id INT, first_name STRING, last_name STRING, gender STRING, level STRING, "
        "start_time BIGINT"
    ),
    keys=("user_id",),
    required=("user_id",),
    max_lengths={"gender": 1, "level": 4},
    sort_keys=("user_id",),
    kind="snapshot",
)

# Keys of stored plays without a song, with what they are looked up by, so that songs
# which the catalogue delivers later still reach them.
UNMATCHED_PLAYS = TableSpec(
    "unmatched_plays",
    _schema("start_time TIMESTAMP_NTZ, user_id INT, session_id INT, song STRING, artist STRING, length DOUBLE"),
    keys=("start_time", "user_id", "session_id"),
)
# Listeners whose data was erased; loads leave their rows out.
ERASED_LISTENERS = TableSpec("erased_listeners", _schema("user_id INT"), keys=("user_id",))
DAILY_SONG_TOTALS = TableSpec(
    "daily_song_totals",
    _schema("play_date DATE, song_id STRING, title STRING, artist_name STRING, plays BIGINT, "
            "listeners BIGINT, paid_plays BIGINT"),
    keys=("play_date", "song_id"),
)
# What each log file's newest delivery held: a digest of every distinct row and its copies.
DELIVERED_ROWS = TableSpec(
    "delivered_rows", _schema("batch STRING, row_digest STRING, copies BIGINT"), keys=("batch", "row_digest"))

DIMENSIONS = (USERS, SONGS, ARTISTS, TIME)
STAR = (USERS, SONGS, ARTISTS, TIME, SONGPLAYS)
# Every table of the load, dimensions created before the fact.
ALL_TABLES = (STAGING_LOGS, STAGING_SONGS, USERS, SONGS, ARTISTS, TIME, SONGPLAYS, LISTENER_STATE)
SPECS = {spec.name: spec for spec in (
    *ALL_TABLES, BAD_LINES, UNMATCHED_PLAYS, ERASED_LISTENERS, DAILY_SONG_TOTALS, DELIVERED_ROWS)}

# Input tables as stored in a source folder (one Parquet dataset each).
RAW_LOG_SCHEMA = _schema(LOG_DDL.replace("userId INT", "userId STRING") + ", src_file STRING")
JSON_LINES_SCHEMA = _schema("path STRING, line_no INT, body STRING")

# The page value that marks a song play.
PLAY_PAGE = "NextSong"
