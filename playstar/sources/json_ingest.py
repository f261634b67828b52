"""Typed ingest of JSON text lines.

Each line is parsed once into a ``VARIANT`` with Spark's JSON parser, and
every column is then extracted by its exact, case-sensitive key and
converted to the declared type.  Values are read as text first so that the
blank-to-NULL rule applies before conversion and a value that is present but
does not convert is detected instead of silently becoming NULL.

Each parsed line carries ``_reason``: NULL for a good line, else
``malformed`` (not exactly one JSON object) or ``bad_value`` (a value that
cannot convert to its column's type).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.functions.text import blank_to_null

MALFORMED = "malformed"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"


def _extract(v: Column, field: T.StructField, path: str | None = None
             ) -> tuple[Column, Column]:
    """(typed value, conversion failed) for one key; ``path`` is a JSON path
    such as ``$.user.id`` (default: the top-level key named like the column).

    Values convert by their text, so ``"39"`` and ``39`` are the same integer
    while ``1.9`` and ``true`` are none.
    """
    # The line is the first element of the parsed array.
    path = "$[0]" + (path or f"$.{field.name}")[1:]
    text = blank_to_null(F.try_variant_get(v, path, "string"))
    if isinstance(field.dataType, T.StringType):
        kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
        nested = F.when(text.rlike(r"^[\[{]"), kind.rlike("^(OBJECT|ARRAY)")).otherwise(F.lit(False))
        return text, nested
    if isinstance(field.dataType, T.IntegralType):
        number = text.try_cast("decimal(38,10)")
        typed = F.when(number == F.floor(number), number.try_cast(field.dataType))
    else:
        typed = text.try_cast(field.dataType)
    return typed, text.isNotNull() & typed.isNull()


def parse_objects(lines: DataFrame, body: str = "body") -> tuple[DataFrame, Column]:
    """Non-empty lines with ``_v``, an array that holds the parsed line first, and
    the condition that a line is exactly one JSON object."""
    keep = [c for c in lines.columns if c != body]
    # The parser stops after the first value, so a line is read as an array that
    # ends in the line's own hash: only if exactly one value precedes it is the
    # line one whole value.  Exploding keeps Spark from parsing once per column.
    mark = F.xxhash64(F.col(body))
    wrapped = F.concat(F.lit("["), F.col(body), F.lit(","), mark.cast("string"), F.lit("]"))
    parsed = lines.where(F.col(body) != F.lit("")).select(
        *keep, mark.alias("_mark"), F.btrim(F.col(body), F.lit(" \t\r\n")).startswith("{").alias("_obj"),
        F.explode(F.array(F.try_parse_json(wrapped))).alias("_v"))
    return parsed, F.col("_obj") & F.coalesce(
        F.try_variant_get("_v", "$[1]", "bigint") == F.col("_mark"), F.lit(False))


def parse_lines(lines: DataFrame, schema: T.StructType, body: str = "body",
                paths: dict[str, str] | None = None) -> DataFrame:
    """Parse non-empty JSON lines into ``schema`` columns plus ``_reason``.

    Other columns of ``lines`` (such as path and line number) are kept in
    front.  Each column reads the top-level key of its own name, or the JSON
    path given for it in ``paths``.  Keys not in the schema are ignored; a
    missing key gives NULL.
    """
    keep = [c for c in lines.columns if c != body]
    parsed, is_object = parse_objects(lines, body)
    values, failures = [], []
    for field in schema.fields:
        value, failed = _extract(F.col("_v"), field, (paths or {}).get(field.name))
        values.append(F.when(is_object, value).cast(field.dataType).alias(field.name))
        failures.append(failed)
    any_failed = F.lit(False)
    for failed in failures:
        any_failed = any_failed | F.coalesce(failed, F.lit(False))
    reason = (F.when(~is_object, F.lit(MALFORMED))
              .when(any_failed, F.lit(BAD_VALUE)))
    return parsed.select(*keep, *values, reason.alias("_reason"))


def fail_on_bad_lines(parsed: DataFrame, what: str, column: str) -> DataFrame:
    """Make the job fail on the first line with a ``_reason``; drop the column.

    The check is folded into ``column``, which must be a column every later
    step reads (such as a key the load filters on), so the optimizer cannot
    prune it away.
    """
    guard = F.when(F.col("_reason").isNotNull(), F.raise_error(F.concat(
        F.lit(f"{what} rejected: "), F.col("_reason"),
        *([F.lit(" at "), F.col("path"), F.lit(":"), F.col("line_no").cast("string")]
          if "path" in parsed.columns and "line_no" in parsed.columns else []))))
    return parsed.withColumn(column, F.coalesce(guard, F.col(column))).drop("_reason")


def read_json_files(spark, root: str, schema: T.StructType, paths: dict[str, str] | None = None,
                    glob: str = "*.json") -> DataFrame:
    """Typed rows from every JSON-lines file under ``root`` (nested folders
    included), with the source ``path`` and a ``_reason`` per line.

    Files are read as text, one row per line, so a file of several objects
    gives several rows and a malformed line is reported instead of hidden.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
             .text(root)
             .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")))
    return parse_lines(lines, schema, paths=paths)


def list_files(spark, root: str, glob: str = "*") -> DataFrame:
    """Inventory of the files under ``root``: path, size and modification
    time.  The file contents are never read (the binary-file source prunes
    the ``content`` column)."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob).load(root)
            .select("path", "length", "modificationTime"))
