"""Toxicity of documents that may disguise their words.

Writers hide words with digits and signs for letters ("1d10t"), separators
("i d i o t", "i.d.i.o.t") and repeated letters ("idiooot").  A disguised token
is a noisy channel's output: its characters span a lattice of possible letters,
and a Viterbi search under a character trigram model of the corpus restores the
likeliest word.  Restored words are then scored by how much more often they, or
words that start alike, occur in toxic than in other labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from playstar.llm.text import IS_GAP, pieces, tidy, utf8

# Letters of the character model; everything else is one more symbol, 0.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïñòóôõöøùúûüýÿœ"
SIZE = len(LETTERS) + 1
CODE = {letter: i + 1 for i, letter in enumerate(LETTERS)}
# What a sign or digit may stand for.
LOOKS_LIKE = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
    "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
SPACED = re.compile(r"(?<!\S)[^\s](?:[ \t][^\s]){3,}(?!\S)")
CORE = re.compile(r"(?:(?<!\S)[@$!(|+](?=\w\w))?\w(?:.*\w)?", re.S)
PLAIN = re.compile(r"(?!.*(.)\1\1)[^\W\d_]+", re.S)
WORDS = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6)
# Tokens that a worker remembers, and the longest of them.
REMEMBERED, LONGEST = 150_000, 40
CHUNK_BYTES = 1_000_000
TOP = 3
LIMIT = 8.0


def letter_codes(text: str) -> np.ndarray:
    table = np.zeros(0x180, np.int64)
    table[[ord(c) for c in LETTERS]] = np.arange(1, SIZE)
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    return table[np.where(points < 0x180, points, 0)]


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each letter after two others, from every document."""
    @tidy
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIZE ** 3, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                c = letter_codes("\n\n".join(
                    t for t in batch.column("text").slice(at, 500).to_pylist() if t) + "\n\n")
                total += np.bincount((c[:-2] * SIZE + c[1:-1]) * SIZE + c[2:], minlength=SIZE ** 3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    counts = np.full(SIZE ** 3, 0.1)
    for row in docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(
            F.sum("n").alias("n")).toLocalIterator():
        counts[row.gram] += row.n
    grid = counts.reshape(SIZE, SIZE, SIZE)
    return np.log(grid / grid.sum(axis=2, keepdims=True)).astype(np.float32)


def restore(token: str, model: np.ndarray) -> str:
    """The likeliest word behind a disguised token.

    A sign or digit stands for one of its letters, other marks for nothing, and
    a letter written three or more times for one or two of it.
    """
    paths = {(0, 0): (0.0, "")}
    for run in re.finditer(r"(.)\1*", token.lower(), re.S):
        char, length = run[1], len(run[0])
        letters = [char] if char in CODE else [*LOOKS_LIKE.get(char, "")]
        times = range(length, length + 1) if length < 3 else (1, 2)
        options = [c * n for c in letters for n in times] or [""]
        found: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, word) in paths.items():
            for option in options:
                p, q, s = a, b, score
                for c in option:
                    s += float(model[p, q, CODE[c]])
                    p, q = q, CODE[c]
                if (p, q) not in found or s > found[p, q][0]:
                    found[p, q] = s, word + option
        paths = found
    return max((score + float(model[a, b, 0]), word) for (a, b), (score, word) in paths.items())[1]


def hidden_spacing(text: str) -> list[str]:
    """Runs of four or more single characters set apart by spaces, joined."""
    return [re.sub(r"\s", "", m[0]) for m in SPACED.finditer(text)]


class Reader:
    """Turns texts into tokens, and tokens into the features of their restored words."""

    def __init__(self, model: np.ndarray):
        self.model = model

    def features(self, token: str) -> set[str]:
        core = CORE.search(token)
        if not core:
            return set()
        core = core[0].lower()
        words = [core] if PLAIN.fullmatch(core) else [*WORDS.findall(core), restore(core, self.model)]
        return {f for w in words if len(w) > 2 for f in (w, *(w[:n] + "*" for n in PREFIXES if len(w) > n))}

    def tokens(self, column: pa.Array) -> Iterator[set[str]]:
        """Distinct tokens of each text, those written with spaces between letters included."""
        data, at = utf8(column)
        for first, last in pieces(at, CHUNK_BYTES):
            gap = IS_GAP[data[at[first]:at[last]]]
            # Only texts with two single characters in a row between spaces are searched.
            hits = np.flatnonzero(gap[:-4] & gap[2:-2] & gap[4:]) if len(gap) > 4 else np.empty(0, int)
            spaced = set(np.searchsorted(at, hits + at[first], "right") - 1)
            for row, text in enumerate(column.slice(first, last - first).to_pylist(), first):
                tokens = set((text or "").split())
                if row in spaced:
                    tokens.update(hidden_spacing(text))
                yield tokens


class Evidence(dict):
    """Weight of a token: its strongest feature's log-odds of toxic against other texts.

    ``own`` is the label of the documents that are read if they were counted
    themselves; their own count is then left out.
    """

    def __init__(self, reader: Reader, lexicon: dict[str, tuple[int, int]], toxic: int, other: int,
                 own: int | None = None):
        super().__init__()
        self.reader, self.lexicon, self.total, self.own = reader, lexicon, (toxic, other), own

    def weight(self, feature: str) -> float:
        toxic, other = self.lexicon.get(feature, (0, 0))
        toxic, other = toxic - (self.own == 1), other - (self.own == 0)
        if toxic < 2:
            return 0.0
        return math.log((toxic + 0.5) / (self.total[0] + 1) * (self.total[1] + 1) / (max(other, 0) + 0.5))

    def __missing__(self, token: str) -> float:
        w = min(LIMIT, max(map(self.weight, self.reader.features(token)), default=0.0))
        if len(token) <= LONGEST:
            self[token] = w
        return w

    def of(self, tokens: set[str]) -> float:
        """Sum of the strongest tokens' weights."""
        if len(self) > REMEMBERED:
            self.clear()
        return sum(sorted(w for w in map(self.__getitem__, tokens) if w > 0)[-TOP:])


def learn(docs: DataFrame, labels: DataFrame, most_labels: int = 40_000) -> tuple[Evidence, float, float]:
    """Lexicon and calibration from labelled documents (``doc_id``, ``toxic``).

    The classifier is fitted on at most ``most_labels`` labelled documents,
    drawn by hash, which also bounds the lexicon: it keeps every feature of two or
    more toxic texts among them that speaks for toxicity.  The character model under
    it covers every document.
    """
    sample = labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    context = docs.sparkSession.sparkContext
    reader = context.broadcast(Reader(character_model(docs)))

    def count(known: frozenset | None):
        @tidy
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: Counter = Counter()
            features: dict[str, set[str]] = {}
            for batch in batches:
                for tokens in reader.value.tokens(batch.column("text")):
                    found: set[str] = set()
                    for token in tokens:
                        if token not in features:
                            own = reader.value.features(token)
                            features[token] = own if known is None else own & known
                        found |= features[token]
                    seen.update(found)
                    seen[""] += 1           # the number of documents
                    if len(features) > REMEMBERED:
                        features.clear()
            yield pa.RecordBatch.from_arrays(
                [pa.array([*seen], pa.string()), pa.array([*seen.values()], pa.int64())], ["feature", "n"])
        return run

    def totals(toxic: int, known: frozenset | None) -> DataFrame:
        return labelled.filter(F.col("toxic") == toxic).select("text").mapInArrow(
            count(known), "feature string, n long").groupBy("feature").agg(F.sum("n").alias("n"))

    in_toxic = {r.feature: r.n for r in totals(1, None).filter("n > 1 or feature = ''").collect()}
    in_other = {r.feature: r.n for r in totals(0, frozenset(in_toxic)).collect()}
    size = in_toxic.pop("", 0), in_other.get("", 0)
    lexicon = {f: (n, in_other.get(f, 0)) for f, n in in_toxic.items()
               if (n + 0.5) * (size[1] + 1) > 2 * (in_other.get(f, 0) + 0.5) * (size[0] + 1)}
    judges = context.broadcast([Evidence(reader.value, lexicon, *size, own) for own in (0, 1)])

    @tidy
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [round(4 * judges.value[toxic].of(tokens)) for toxic, tokens in
                     zip(batch.column("toxic").to_pylist(), reader.value.tokens(batch.column("text")))]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.int32())],
                                             ["toxic", "evidence"])

    table = labelled.select("toxic", "text").mapInArrow(weigh, "toxic int, evidence int").groupBy(
        "toxic", "evidence").count().toPandas()
    offset, slope = fit_logistic(table["evidence"].to_numpy() / 4, table["toxic"].to_numpy(),
                                 table["count"].to_numpy())
    return Evidence(reader.value, lexicon, *size), offset, slope


def fit_logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Offset and slope of P(y) by Newton steps, lightly held towards a rare label."""
    if not len(x):
        return -4.0, 0.5
    # Two made-up points keep the fit finite when the labels separate fully or one is absent.
    x, y, n = np.append(x, [0.0, TOP * LIMIT]), np.append(y, [0, 1]), np.append(n, [1.0, 1.0])
    x = np.stack([np.ones_like(x), x])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-beta @ x))
        gradient = x @ (n * (y - p)) - 0.01 * beta
        beta += np.clip(np.linalg.solve((x * (n * p * (1 - p))) @ x.T + 0.01 * np.eye(2), gradient), -2, 2)
    return float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, evidence: Evidence, offset: float, slope: float) -> DataFrame:
    """The input with ``toxicity``, the probability that a text is toxic (0 to 1).

    NULL and empty texts get the score of a text without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(evidence)
    others = [c for c in docs.columns if c != "toxicity"]

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = shared.value
        for batch in batches:
            found = np.array([judge.of(t) for t in judge.reader.tokens(batch.column("text"))], float)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-(offset + slope * found))))], [*others, "toxicity"])

    kept = docs.select(*others)
    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("toxicity", DoubleType())]))


def trained_rows(doc_id: Column) -> Column:
    """Documents whose labels may be learnt from: four fifths, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 != 0, F.lit(False))
