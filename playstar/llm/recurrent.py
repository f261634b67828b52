"""Log-likelihood of whole documents under a gated recurrent language model.

The next word is predicted in two factors.  A small GRU, written in numpy, gives
the class of the word from all that came before; the word within its class
follows from corpus counts.  The most frequent words are classes of their own,
the others are classed by how they end.  Documents run side by side in lanes;
the state is carried from window to window until a document ends, so no text is
cut off.  Training is truncated backpropagation: each task strings its documents
together, learns from equal stretches of them side by side, and the tasks' weights
are averaged after every round.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.llm.text import pieces, tidy, utf8, word_hashes
from playstar.session import ensure_checkpoint_dir

CHUNK_BYTES = 1_500_000
# Different words that a task counts before it hands them on.
HELD_WORDS = 500_000
LANES, SCORED_STEPS = 512, 8
WINDOW, HIDDEN = 32, 32
TRAINED_LANES = 64
# Classes of words that a task holds before it runs them side by side.
HELD_CLASSES = 2_000_000
OWN_CLASSES, ENDINGS, OTHER_ENDINGS = 64, 55, 8
END = OWN_CLASSES + ENDINGS + OTHER_ENDINGS     # class of the end of a text
CLASSES = END + 1                               # as an input, this stands for its start
# Words whose counts every task holds; the counts of rarer ones are joined.
SHARED_WORDS = 65_536
LEADING_BITS = 18
ROUNDS = 6


def trained_documents(doc_id: Column) -> Column:
    """Documents the model may learn from: six sevenths, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 != 2, F.lit(True))


def training_round(doc_id: Column) -> Column:
    """The round in which the network learns from a document."""
    return F.pmod(F.xxhash64(doc_id, F.lit(4)), F.lit(ROUNDS))


def lower_words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For ranges of rows: first, last, word hashes, their last two bytes, and the rows' bounds.

    A-Z are lowered first.
    """
    data, at = utf8(column)
    for first, last in pieces(at, CHUNK_BYTES):
        part, bounds = data[at[first]:at[last]], at[first:last + 1] - at[first]
        part = np.insert(part + np.uint8(32) * ((part >= 65) & (part <= 90)), bounds[1:-1], 32)
        hashes, start, end = word_hashes(part)
        ending = part[end - 1].astype(np.int64) * 256 + np.where(end - start > 1, part[end - 2], 0)
        yield first, last, hashes, ending, np.searchsorted(start, bounds + np.arange(len(bounds)))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` and ``n`` of every word in the texts."""
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
            word, ending, n = map(np.concatenate, zip(*parts))
            word, first, which = np.unique(word, return_index=True, return_inverse=True)
            return word, ending[first], np.bincount(which, n, len(word)).astype(np.int64)

        def batch_of(word: np.ndarray, ending: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(word.view(np.int64)), pa.array(ending), pa.array(n)], ["word", "ending", "n"])

        parts = []
        for batch in batches:
            for _, _, hashes, last_two, _ in lower_words(batch.column("text")):
                parts.append(merged([(hashes, last_two, np.ones(len(hashes), np.int64))]))
                if sum(len(part[0]) for part in parts) > 2 * HELD_WORDS:
                    parts = [merged(parts)]
                    if len(parts[0][0]) > HELD_WORDS:
                        yield batch_of(*parts.pop())
        if parts:
            yield batch_of(*merged(parts))

    return docs.select("text").mapInArrow(run, "word long, ending long, n long").groupBy("word").agg(
        F.min("ending").alias("ending"), F.sum("n").alias("n"))


class Vocabulary:
    """Classes and counts of words; bounded by the number of shared words and endings."""

    def __init__(self, counts: DataFrame, documents: int):
        common = counts.orderBy(F.desc("n"), "word").limit(SHARED_WORDS).toPandas()
        words = common["word"].to_numpy(np.int64, copy=True).view(np.uint64)
        order = np.argsort(words)
        # The last entry stands for all words that are not shared.
        self.words = np.append(words[order], np.uint64(2 ** 64 - 1))
        self.counts = np.append(common["n"].to_numpy()[order], -1)
        self.first = self.first_places(self.words)
        own = np.full(len(words), -1)
        own[:OWN_CLASSES] = np.arange(min(OWN_CLASSES, len(words)))
        self.own = np.append(own[order], -1)
        # Endings have two bytes, so there are 65,536 at most.
        rest = counts.join(F.broadcast(counts.sparkSession.createDataFrame(
            common[["word"]].head(OWN_CLASSES))), "word", "left_anti") if len(words) else counts
        ends = rest.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("types")).orderBy(
            F.desc("n"), "ending").toPandas()
        self.class_of = OWN_CLASSES + ENDINGS + np.arange(65536) % OTHER_ENDINGS
        self.class_of[ends["ending"][:ENDINGS]] = OWN_CLASSES + np.arange(min(ENDINGS, len(ends)))
        group = self.class_of[ends["ending"]]
        tokens, types = (np.bincount(group, ends[c], CLASSES) for c in ("n", "types"))
        self.total = int(common["n"].head(OWN_CLASSES).sum() + ends["n"].sum()) + documents
        self.types = min(OWN_CLASSES, len(words)) + int(ends["types"].sum()) + 1
        self.documents = documents
        # log10 of what a word's count plus one is divided by, in its class.
        self.share = np.log10(tokens + types + 1)
        tokens[:len(own[:OWN_CLASSES])] += common["n"].head(OWN_CLASSES)
        tokens[END] = documents
        self.frequency = (tokens + 1) / (tokens + 1).sum()

    @staticmethod
    def first_places(words: np.ndarray) -> np.ndarray:
        """Where the words with each value of their leading bits begin."""
        return np.searchsorted(words, np.arange(1 << LEADING_BITS, dtype=np.uint64) << np.uint64(64 - LEADING_BITS))

    def read(self, hashes: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of each word, and its count (-1 if not shared)."""
        at = self.first[(hashes >> np.uint64(64 - LEADING_BITS)).view(np.int64)]
        behind = np.flatnonzero(self.words[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self.words[at[behind]] < hashes[behind]]
        at[self.words[at] != hashes] = len(self.words) - 1
        own = self.own[at]
        return np.where(own >= 0, own, self.class_of[ending]), self.counts[at]


def starts_of(inputs: np.ndarray) -> list[np.ndarray]:
    """For each step, the lanes in which a text starts."""
    step, lane = np.nonzero(inputs == CLASSES)
    return np.split(lane, np.searchsorted(step, np.arange(1, len(inputs))))


class Gru:
    """Gated recurrent unit over classes, with a softmax over the next class.

    The first axis of its weights is the update gate, the reset gate and the new state.
    """

    def __init__(self, frequency: np.ndarray):
        random = np.random.default_rng(7)
        small = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
        self.weights = [small(3, CLASSES + 1, HIDDEN), small(3, HIDDEN, HIDDEN), small(HIDDEN, CLASSES),
                        np.log(frequency).astype(np.float32)]

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights])

    def load(self, flat: np.ndarray) -> None:
        """Take the weights from one array; they stay views of it if it is of their type."""
        flat = np.asarray(flat, np.float32)
        ends = np.cumsum([w.size for w in self.weights])
        self.weights = [part.reshape(w.shape) for part, w in zip(np.split(flat, ends[:-1]), self.weights)]

    def forward(self, inputs: np.ndarray, state: np.ndarray, keep: list | None = None
                ) -> tuple[np.ndarray, np.ndarray]:
        """States after each step of a window, and the last one; a start resets the state."""
        # A gate is (1 + tanh(x / 2)) / 2.
        half = np.array([0.5, 0.5, 1], np.float32)[:, None, None]
        table, recur = (half * weights for weights in self.weights[:2])
        given, starts = table[:, inputs], starts_of(inputs)
        states = np.empty((len(inputs) + 1, *state.shape), np.float32)
        states[0] = state
        room = np.empty((5, len(inputs) if keep is not None else 1, *state.shape), np.float32)
        for t in range(len(inputs)):
            state = states[t]
            if len(starts[t]):
                state = state.copy()
                state[starts[t]] = 0
            now = room[:, t if keep is not None else 0]
            held, gates, new, moved = now[:3], now[:2], now[3], now[4]
            np.matmul(state, recur, out=held)
            gates += given[:2, t]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            np.multiply(gates[1], held[2], out=new)
            new += given[2, t]
            np.tanh(new, out=new)
            np.subtract(state, new, out=moved)
            np.multiply(moved, gates[0], out=states[t + 1])
            states[t + 1] += new
        if keep is not None:
            before = states[:-1].copy()
            before[inputs == CLASSES] = 0
            keep += [starts, before, room]
        return states[1:], states[-1]

    def odds(self, states: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unnormalised probability of each class after each state, their sums, and the wanted one's logarithm."""
        out, bias = self.weights[2:]
        scores = states.reshape(-1, HIDDEN) @ out
        scores += bias
        # States lie between -1 and 1, which bounds the scores; exp() is safe up to 88.
        if not (np.abs(out).sum(axis=0) + np.abs(bias)).max() < 80:
            scores -= scores.max(axis=1, keepdims=True)
        found = scores[np.arange(len(wanted)), wanted]
        np.exp(scores, out=scores)
        return scores, scores @ np.ones(CLASSES, np.float32), found

    def log_likelihood(self, states: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of the wanted class after each state."""
        _, total, found = self.odds(states, wanted)
        return found - np.log(total)

    def gradients(self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of a window's mean loss, truncated at its start, and the last state."""
        kept: list = []
        states, last = self.forward(inputs, state, kept)
        starts, before, (update, reset, held, new, moved) = kept
        real = targets.ravel() >= 0
        wanted = np.maximum(targets.ravel(), 0)
        error, total, _ = self.odds(states, wanted)
        share = real / np.float32(max(1, real.sum()))
        error *= (share / total)[:, None]
        error[np.arange(len(wanted)), wanted] -= share
        table, recur, out, _ = self.weights
        from_output = (error @ out.T).reshape(states.shape)
        # What a state's gradient is multiplied by on its way to each gate.
        to_new = (1 - update) * (1 - new * new)
        to = np.empty((3, *states.shape), np.float32)
        np.multiply(moved * update, 1 - update, out=to[0])
        np.multiply(to_new, reset, out=to[2])
        np.multiply(to[2] * held, 1 - reset, out=to[1])
        back = np.ascontiguousarray(recur.transpose(0, 2, 1))
        later, wanted, through = np.zeros_like(state), np.empty_like(to), np.empty((3, *state.shape), np.float32)
        for t in range(len(inputs) - 1, -1, -1):
            now = from_output[t]
            now += later
            np.multiply(now, to[:, t], out=wanted[:, t])
            np.matmul(wanted[:, t], back, out=through)
            np.multiply(now, update[t], out=later)
            for part in through:
                later += part
            if len(starts[t]):
                later[starts[t]] = 0
        of_recur = before.reshape(-1, HIDDEN).T @ wanted.reshape(3, -1, HIDDEN)
        np.multiply(from_output, to_new, out=wanted[2])
        # Each input symbol's gradient is the sum over the steps that saw it.
        order = np.argsort(inputs, axis=None, kind="stable")
        seen, first = np.unique(inputs.ravel()[order], return_index=True)
        of_table = np.zeros_like(table)
        of_table[:, seen] = np.add.reduceat(wanted.reshape(3, -1, HIDDEN)[:, order], first, axis=1)
        return np.concatenate([of_table.ravel(), of_recur.ravel(), (states.reshape(-1, HIDDEN).T @ error).ravel(),
                               error.sum(axis=0)]), last


class HeldTexts:
    """Classes of the words of texts that wait to be run side by side."""

    def __init__(self):
        self.parts, self.size = [], 0

    def add(self, classes: np.ndarray, bounds: np.ndarray) -> bool:
        """Hold more texts; whether there are enough now."""
        self.parts.append((classes.astype(np.int16), np.diff(bounds)))
        self.size += len(classes)
        return self.size >= HELD_CLASSES

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """The classes and the texts' bounds in them; nothing is held afterwards."""
        classes, sizes = map(np.concatenate, zip(*self.parts))
        self.parts, self.size = [], 0
        return classes, np.append(0, np.cumsum(sizes))


def stretches(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts strung together, each followed by its end, and dealt to lanes of equal length.

    Returns what the model sees and the class it learns to expect then (steps by lanes,
    -1 after the last text).  A text at the border of two lanes goes on in the next one.
    """
    line = np.insert(classes, bounds[1:], END)
    lanes = int(np.clip(len(line) // (8 * WINDOW), 1, TRAINED_LANES))
    steps = -(-len(line) // lanes)
    targets = np.full(steps * lanes, -1, np.int16)
    targets[:len(line)] = line
    before = np.append(np.int16(END), targets[:-1])
    inputs = np.where((before == END) | (before < 0), np.int16(CLASSES), before)
    return tuple(np.ascontiguousarray(part.reshape(lanes, steps).T) for part in (inputs, targets))


def lanes(classes: np.ndarray, bounds: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal whole texts to lanes, each text followed by its end.

    Returns the classes (steps by lanes, -1 where a lane has ended) and the text
    that each belongs to.  Longer lanes come first.  There are no more lanes than
    twice what the longest text leaves work for.
    """
    sizes = np.diff(bounds) + 1
    most = min(most, len(sizes), -(-2 * int(sizes.sum()) // int(sizes.max())))
    load = [(0, lane, []) for lane in range(most)]
    for text in np.argsort(-sizes, kind="stable").tolist():
        steps, lane, texts = load[0]
        texts.append(text)
        heapq.heapreplace(load, (steps + int(sizes[text]), lane, texts))
    load.sort(key=lambda lane: -lane[0])
    targets = np.full((len(load), load[0][0]), -1, np.int16)
    owner = np.zeros(targets.shape, np.int32)
    for row, (_, _, texts) in enumerate(load):
        step = 0
        for text in texts:
            stop = step + sizes[text]
            targets[row, step:stop - 1] = classes[bounds[text]:bounds[text + 1]]
            targets[row, stop - 1] = END
            owner[row, step:stop] = text
            step = stop
    return targets.T, owner.T


def inputs_of(targets: np.ndarray) -> np.ndarray:
    """What the model sees before each target: the class before it, or a start."""
    before = np.vstack([np.full((1, targets.shape[1]), END, np.int16), targets[:-1]])
    return np.where((before == END) | (before < 0), np.int16(CLASSES), before)


def log_likelihoods(model: Gru, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of each text's classes and its end."""
    targets, owner = lanes(classes, bounds, LANES)
    inputs, state = inputs_of(targets), np.zeros((targets.shape[1], HIDDEN), np.float32)
    score = np.zeros(len(bounds) - 1)
    for at in range(0, len(targets), SCORED_STEPS):
        live = int((targets[at] >= 0).sum())
        now = slice(at, at + SCORED_STEPS)
        states, state = model.forward(inputs[now, :live], state[:live])
        wanted = targets[now, :live].ravel()
        logs = model.log_likelihood(states, np.maximum(wanted, 0))
        score += np.bincount(owner[now, :live].ravel(), logs * (wanted >= 0), len(score))
    return score


class Trainer:
    """Adam steps on a model of one's own, over texts given part by part."""

    def __init__(self, start: Gru):
        self.model, self.weights = Gru(np.ones(CLASSES)), start.flat()
        self.model.load(self.weights)
        self.mean, self.square = np.zeros((2, len(self.weights)), np.float32)
        self.steps = self.tokens = 0

    def learn(self, classes: np.ndarray, bounds: np.ndarray) -> None:
        inputs, targets = stretches(classes, bounds)
        state = np.zeros((targets.shape[1], HIDDEN), np.float32)
        for at in range(0, len(targets), WINDOW):
            now = slice(at, at + WINDOW)
            grad, state = self.model.gradients(inputs[now], targets[now], state)
            np.clip(grad, -0.1, 0.1, out=grad)
            self.steps += 1
            self.mean += np.float32(0.1) * (grad - self.mean)
            self.square += np.float32(0.01) * (grad * grad - self.square)
            size = np.sqrt(self.square / np.float32(1 - 0.99 ** self.steps)) + np.float32(1e-8)
            self.weights -= np.float32(0.01 / (1 - 0.9 ** self.steps)) * self.mean / size
        self.tokens += len(classes) + len(bounds) - 1


def train(docs: DataFrame, vocabulary: Vocabulary) -> Gru:
    """Train in rounds that together cover all documents, each used once."""
    model = Gru(vocabulary.frequency)
    context = docs.sparkSession.sparkContext
    words = context.broadcast(vocabulary)
    for turn in range(ROUNDS):
        start = context.broadcast(model)

        @tidy
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = Trainer(start.value)
            held = HeldTexts()
            for batch in batches:
                for _, _, hashes, ending, bounds in lower_words(batch.column("text")):
                    if held.add(words.value.read(hashes, ending)[0], bounds):
                        own.learn(*held.take())
            if held.parts:
                own.learn(*held.take())
            flat, tokens = own.weights.astype(float), own.tokens
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat))), pa.array(flat * tokens), pa.array(np.full(len(flat), float(tokens)))],
                ["i", "weighted", "tokens"])

        averaged = docs.filter(training_round(F.col("doc_id")) == turn).select("text").mapInArrow(
            run, "i long, weighted double, tokens double").groupBy("i").agg(
            F.try_divide(F.sum("weighted"), F.sum("tokens")).alias("w")).orderBy("i").toPandas()["w"].to_numpy()
        if len(averaged) and np.isfinite(averaged).all():
            model.load(averaged)
    return model


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the text and its end,
    ``base_score`` that of an add-one unigram model over the same counts.
    Documents that are held out are scored but not learnt from.  NULL counts as
    an empty text, which is its end alone.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
    learnt = docs.filter(trained_documents(F.col("doc_id")))
    counts = word_counts(learnt).checkpoint()
    vocabulary = Vocabulary(counts, learnt.count())
    context = docs.sparkSession.sparkContext
    words, model = context.broadcast(vocabulary), context.broadcast(train(learnt, vocabulary))

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, waiting = words.value, HeldTexts(), []

        def batch_of(keys: list[pa.Array], **given: np.ndarray) -> pa.RecordBatch:
            # Rows without a word are spread by their place.
            values = {"word": np.arange(len(keys[0])), **dict.fromkeys(["times", "n_tokens", "n_known"], 0),
                      **dict.fromkeys(["base", "score"], 0.0), **given}
            return pa.RecordBatch.from_arrays(
                [*keys, *[pa.array(np.broadcast_to(v, len(keys[0]))) for v in values.values()]],
                ["doc_id", "content", *values])

        def scored() -> pa.RecordBatch:
            keys = [pa.concat_arrays(column) for column in zip(*waiting)]
            waiting.clear()
            return batch_of(keys, score=log_likelihoods(model.value, *held.take()) / np.log(10))

        for batch in batches:
            for first, last, hashes, ending, bounds in lower_words(batch.column("text")):
                group, count = known.read(hashes, ending)
                rows = last - first
                row = np.repeat(np.arange(rows), np.diff(bounds))
                shared = count >= 0
                logs = np.log10(np.maximum(count, 0) + 1.0)
                keys = [batch.column(name).slice(first, rows) for name in ("doc_id", "content")]
                yield batch_of(keys, n_tokens=np.diff(bounds) + 1,
                               n_known=np.bincount(row, shared, rows).astype(np.int64),
                               base=np.bincount(row, logs, rows),
                               score=np.bincount(row, (group >= OWN_CLASSES) * (logs - known.share[group]), rows))
                # One more row for each word of a document whose count is not here.
                rare = np.flatnonzero(~shared)
                pair = np.stack([row[rare].astype(np.uint64), hashes[rare]])
                pair = pair[:, np.lexsort(pair)]
                differs = np.concatenate([[True], (pair[:, 1:] != pair[:, :-1]).any(axis=0)])
                new = np.flatnonzero(differs[:pair.shape[1]])
                which = pa.array(pair[0, new].astype(np.int64))
                yield batch_of([key.take(which) for key in keys], word=pair[1, new].view(np.int64),
                               times=np.diff(np.append(new, pair.shape[1])))
                waiting.append(keys)
                if held.add(group, bounds):
                    yield scored()
        if waiting:
            yield scored()

    parts = docs.mapInArrow(run, "doc_id long, content long, word long, times long, n_tokens long, n_known long, "
                                 "base double, score double")
    seen = F.coalesce("n", F.lit(0))
    log = F.col("times") * F.log10(seen + 1)
    total, types = float(vocabulary.total), vocabulary.types
    end_known = int(vocabulary.documents > 0)
    # Rows with the same id and text are summed together, shared out evenly and listed one by one.
    rows = F.count_if(F.col("n_tokens") > 0)
    known = F.sum("n_known") + F.sum(F.when(seen > 0, F.col("times")).otherwise(0))
    return parts.join(counts.select("word", "n"), "word", "left").groupBy("doc_id", "content").agg(
        rows.alias("rows"), (F.sum("n_tokens") / rows).cast("long").alias("n_tokens"),
        ((known / rows).cast("long") + end_known).alias("n_known"),
        (F.sum(F.col("base") + log) / rows).alias("base"), (F.sum(F.col("score") + log) / rows).alias("score")).select(
        "*", F.explode(F.array_repeat(F.lit(1), F.col("rows").cast("int")))).select(
        "doc_id", (~trained_documents(F.col("doc_id"))).alias("held_out"), "n_tokens", "n_known",
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base") + F.log10(F.lit(vocabulary.documents + 1.0))
         - F.col("n_tokens") * F.log10(F.lit(total + types + 1))).alias("base_score"), "score")
