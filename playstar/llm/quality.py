"""Quality rules whose cut-offs follow from the data.

Word, symbol and repetition measures of every document go into one mergeable
quantile sketch per measure, language and source.  A document is dropped when
a measure lies far outside the usual spread of its own group, so a source of
source code or verse is held to its own habits instead of a fixed cut-off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.llm.text import GAP, broadcast_small, words_of
from playstar.session import ensure_checkpoint_dir

SYMBOLS = "[#*$%&|<>]"
SKETCH_SIZE = 400

# Measure: its expression, and the least spread that counts as usual, so that
# a group whose documents all agree doesn't drop the first that differs a bit.
MEASURES = {
    "symbol_share": ("n_symbols / word_chars", 0.03),
    "repeat_share": ("n_repeat_words / n_words", 0.1),
    "line_copy_share": ("n_dup_lines / n_words", 0.02),
}


def _windows_repeated(words: Column) -> Column:
    """Hash and position of each three-word window, sorted by hash."""
    return F.sort_array(F.transform(
        F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(
            F.array().cast("array<int>")),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"),
                           i.alias("at"))))


def text_measures(docs: DataFrame) -> DataFrame:
    """Adds the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    and ``n_repeat_words``; all 0 for NULL or blank texts.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_replace(line, GAP, "") != "")
    # Each array is used more than once in the step after it, so it is computed once.
    counted = docs.withColumns({"_words": words_of(F.col("text")), "_lines": lines}).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_sorted": _windows_repeated(F.col("_words")),
    }).drop("_words", "_lines")
    hash_at = lambda i: F.get("_sorted", i)["h"]
    again = F.filter("_sorted", lambda w, i: F.coalesce(hash_at(i - 1) == w["h"], F.lit(False))
                     | F.coalesce(hash_at(i + 1) == w["h"], F.lit(False)))
    starts = counted.withColumn("_starts", F.sort_array(F.transform(again, lambda w: w["at"]))).drop("_sorted")
    # Each repeated window covers three words, less what the next one covers.
    covered = F.aggregate(
        F.transform("_starts", lambda at, i: F.least(
            F.lit(3), F.coalesce(F.get("_starts", i + 1) - at, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return starts.withColumn("n_repeat_words", covered).drop("_starts")


def base_rules(n_words: Column, n_repeat_words: Column) -> Column:
    """Fixed rules: too short, or more than half of the words in repeated windows."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def quality_verdicts(docs: DataFrame, spread: float = 3.0) -> DataFrame:
    """One row per input row: ``doc_id``, the text measures, ``base_failed`` and ``kept``.

    ``kept`` is false for documents that fail the base rules or that exceed, in
    any measure, their group's upper quartile by more than ``spread`` times the
    distance between median and upper quartile (or the measure's least spread).
    Only documents that pass the base rules shape the quantiles.  NULL language
    or source is a group of its own.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    share = {name: F.coalesce(F.try_divide(*[F.col(c) for c in rule.split(" / ")]), F.lit(0.0))
             for name, (rule, _) in MEASURES.items()}
    measured = text_measures(docs.select("doc_id", "text", "lang", "source")).drop("text").withColumn(
        "base_failed", base_rules(F.col("n_words"), F.col("n_repeat_words"))).checkpoint()
    sketches = measured.filter(~F.col("base_failed")).groupBy("lang", "source").agg(*[
        F.kll_sketch_agg_double(value, F.lit(SKETCH_SIZE)).alias(name) for name, value in share.items()])

    def fence(name: str, least: float) -> Column:
        middle, upper = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.5, 0.75))
        return (upper + spread * F.greatest(upper - middle, F.lit(least))).alias(f"{name}_limit")

    limits = broadcast_small(sketches.select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"),
        *[fence(name, least) for name, (_, least) in MEASURES.items()]).checkpoint())
    judged = measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang"))
                           & F.col("source").eqNullSafe(F.col("_source")), "left")
    within = F.lit(True)
    for name, value in share.items():
        within = within & F.coalesce(value <= F.col(f"{name}_limit"), F.lit(True))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", (~F.col("base_failed") & within).alias("kept"))
