"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a stretch of text; a
Viterbi pass keeps, for each position, only the best score and the number of
pieces that reach it.  On equal scores the longest last piece wins, as in the
usual unigram tokenizers.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
# A character outside the vocabulary costs this much more than the worst piece.
UNKNOWN_PENALTY = 10.0
REMEMBERED = 400_000


def rank_scores(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece model, scored from their rank by Zipf's law.

    Models trained as BPE store ranks only.  Scores are multiples of 1/1024, so
    sums are exact and ties don't depend on the order of addition.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usable = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return {model.id_to_piece(i): -round(1024 * math.log(rank + 2)) / 1024
            for rank, i in enumerate(sorted(usable, key=lambda i: -model.get_score(i)))}


class Counter(dict):
    """Piece count and score of a stretch of text, worked out when first asked for."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece in scores if len(piece) == 1}
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        # Pieces hold a space at their start at most, so texts can be cut before spaces.
        apart = SPACE in scores and not any(SPACE in p.lstrip(SPACE) for p in scores)
        self.cut = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else r"(?s).+").findall

    def __missing__(self, stretch: str) -> tuple[int, float]:
        best, count, at = [0.0], [0], 0

        def step_to(end: int) -> None:
            """Close the positions before ``end``: an unknown character is one token a byte."""
            nonlocal at
            while True:
                if at and stretch[at - 1] not in self.single and best[at - 1] + self.unknown > best[at]:
                    best[at] = best[at - 1] + self.unknown
                    count[at] = count[at - 1] + len(stretch[at - 1].encode("utf-8", "surrogatepass"))
                if at >= end:
                    return
                at += 1
                best.append(-math.inf)
                count.append(0)
                if at == end:
                    return

        # Matches come by their end, the longest first, so the first of equals stays.
        for last, (length, score) in self.automaton.iter(stretch):
            if last >= at:
                step_to(last + 1)
            total = best[at - length] + score
            if total > best[at]:
                best[at], count[at] = total, count[at - length] + 1
        if at < len(stretch):
            step_to(len(stretch))
        step_to(at)
        self[stretch] = result = count[at], best[at]
        return result

    def measure(self, text: str) -> tuple[int, float]:
        """Number of pieces and total score of a whole text."""
        if len(self) > REMEMBERED:
            self.clear()
        if not text:
            return 0, 0.0
        found = list(map(self.__getitem__, self.cut(SPACE + text.replace(" ", SPACE))))
        return sum(n for n, _ in found), math.fsum(s for _, s in found)


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_tokens`` and ``score``, the total of
    the best segmentation.

    A space is put before the text and spaces become the vocabulary's space
    mark; characters outside the vocabulary count one token per UTF-8 byte.
    NULL and empty texts have no tokens.
    """
    # Workers keep the broadcast counter, with the stretches it remembers, between tasks.
    shared = docs.sparkSession.sparkContext.broadcast(Counter(scores))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared.value
        for batch in batches:
            rows = [counter.measure(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in rows], pa.int64()),
                 pa.array([s for _, s in rows], pa.float64())], ["doc_id", "n_tokens", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, score double")
