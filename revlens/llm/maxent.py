"""Log-probability of texts under a hashed maximum-entropy language model.

The first guess at a word comes from a softmax over classes: the most frequent
words are a class each, all others fall into classes by their ending.  The class
is predicted from hashed features of the three classes before it, the word's
place in the class from word counts, with one count left for unknown words.

Features of the words themselves then correct the guess: the bigram and the
trigram.  Each multiplies the probability of every word that followed
its context by a weight above 1, so it moves both the class and the word in it.
The weights follow from counts in closed form, and so does their normaliser:

    weight = 1 + n(context, word) / (prior * guess)
    normaliser = 1 + n(context) / prior

Class weights depend on counts of classes after their contexts only, whose
number is bounded by the number of classes, so each gradient update runs over
them in Spark and covers every token of the corpus.  Counts of word features grow
with the corpus and are never in one place: texts are kept in chunks of numbered
words, each chunk sends the hashes of its features to the partitions that own
them, and gets their counts over all training texts back.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import id_remainder, read, stored, text_bytes

HEADS = 24
ENDINGS = 24
CLASSES = HEADS + ENDINGS
# Contexts also hold the place before a text.
START = CLASSES
BASE = CLASSES + 1
# Rows of hashed features; each has a weight for every class.
FEATURE_ROWS = 1 << 14
UPDATES = 10
# Weight of the guess so far against the counts after a context: bigram, trigram.
PRIORS = (100, 10)
# Words whose counts are sent to the workers, at most.
FREQUENT = 1 << 18
END = b""
# Distinct words a worker holds, and tokens it scores at once.
_HELD_WORDS = 500_000
_CHUNK = 1 << 18


def tokens(text: bytes | None) -> list[bytes]:
    """Words in lower case (A-Z), then the end."""
    return [*(text or b"").lower().split(), END]


def word_code(word: bytes) -> int:
    code = xxhash.xxh64_intdigest(word)
    return code - (1 << 64) if code >> 63 else code


def _ending(word: bytes) -> int:
    return HEADS + zlib.crc32(word[-2:]) % ENDINGS


def feature_rows(contexts: np.ndarray) -> np.ndarray:
    """Hashed features of contexts (three classes in one number): bigram, trigram and three skips."""
    third, second, first = contexts // (BASE * BASE), contexts // BASE % BASE, contexts % BASE
    values = np.stack([first, second * BASE + first, second, third, third * BASE + first], axis=1).astype(np.uint64)
    h = (values + np.arange(1, 6, dtype=np.uint64) * np.uint64(1 << 32)) * np.uint64(0x9E3779B97F4A7C15)
    return (h >> np.uint64(64 - FEATURE_ROWS.bit_length() + 1)).astype(np.int64)


def class_log_probabilities(weights: np.ndarray, bias: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Natural log-probability of every class after each context."""
    z = bias + sum(weights[rows] for rows in feature_rows(contexts).T)
    z -= z.max(axis=1, keepdims=True)
    return z - np.log(np.exp(z).sum(axis=1, keepdims=True))


@dataclass
class Model:
    """What scoring needs beside the counts of rare words and of word features."""

    n_texts: int
    n_tokens: int
    n_words: int
    heads: dict[int, int]
    codes: np.ndarray  # of frequent words, ascending
    counts: np.ndarray
    class_sizes: np.ndarray  # tokens, distinct words and one unknown word, by class
    weights: np.ndarray = field(default_factory=lambda: np.zeros((FEATURE_ROWS, CLASSES), np.float32))
    bias: np.ndarray = field(default_factory=lambda: np.zeros(CLASSES, np.float32))
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def width(self) -> int:
        """Bits of a word feature's hash; they grow with the corpus, so that one in a hundred at most meets another."""
        return min(64, max(30, self.n_tokens.bit_length() + 8))


class _Lexicon:
    """Numbers the words a worker meets, with each one's hash, class and known count (-1: rare)."""

    def __init__(self, model: Model):
        self.model = model
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.table = np.zeros((0, 3), np.int64)
        self._heads = np.array(sorted(model.heads), np.int64)
        self._head_classes = np.array([model.heads[c] for c in sorted(model.heads)], np.int64)

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of words, and the table of all words so far."""
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        new = list(islice(self.numbers, len(self.table), None))
        if new:
            codes = np.fromiter(map(xxhash.xxh64_intdigest, new), np.uint64, len(new)).view(np.int64)
            head = _found(self._heads, codes)
            classes = np.where(head >= 0, self._head_classes[head], np.fromiter(map(_ending, new), np.int64, len(new)))
            known = _found(self.model.codes, codes)
            counts = np.where(known >= 0, self.model.counts[known], -1) if len(self.model.codes) else np.full(len(new), -1)
            self.table = np.concatenate([self.table, np.stack([codes, classes, counts], axis=1)])
        return numbers, self.table


def _found(ascending: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value stands in an ascending array, -1 where it doesn't."""
    place = np.searchsorted(ascending, values)
    inside = place < len(ascending)
    inside[inside] = ascending[place[inside]] == values[inside]
    return np.where(inside, place, -1)


_lexicons: dict[str, _Lexicon] = {}


def _lexicon(model: Model) -> _Lexicon:
    if model.name not in _lexicons or len(_lexicons[model.name].numbers) > _HELD_WORDS:
        _lexicons.clear()
        _lexicons[model.name] = _Lexicon(model)
    return _lexicons[model.name]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes], np.ndarray]]:
    """Rows' other columns, their tokens in a row, and the number of each one's tokens; a text is never cut."""
    for batch in batches:
        rows, words, sizes = [], [], []
        for *row, text in zip(*(c.to_pylist() for c in batch.columns[:-1]), batch.columns[-1]):
            own = tokens(text.as_py())
            rows.append(row)
            words += own
            sizes.append(len(own))
            if len(words) >= _CHUNK:
                yield rows, words, np.array(sizes)
                rows, words, sizes = [], [], []
        if rows:
            yield rows, words, np.array(sizes)


def _contexts(classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each token the three classes before it, within its text."""
    place = np.arange(len(classes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    context = np.zeros(len(classes), np.int64)
    for back in (3, 2, 1):
        before = np.concatenate([np.full(min(back, len(classes)), START), classes[:-back]])
        context = context * BASE + np.where(place >= back, before, START)
    return context


def _packed(values: np.ndarray) -> bytes:
    """An array compressed with all first bytes first, which suits small numbers."""
    data = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    plain = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")
    return np.frombuffer(plain, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values, ascending.  Sorting is much faster here than ``np.unique``, which hashes them."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _places(values: np.ndarray) -> np.ndarray:
    """For each value its place among the distinct ones."""
    order = np.argsort(values)
    ascending = values[order]
    places = np.empty(len(values), np.int64)
    places[order] = np.cumsum(np.concatenate([[0], ascending[1:] != ascending[:-1]]))
    return places


def _feature(kind: int, context: np.ndarray, word: np.ndarray | np.uint64) -> np.ndarray:
    """Hashes of words after contexts."""
    h = (context + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
    h = ((h ^ (h >> np.uint64(29))) + word) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class _Chunk:
    """Texts as numbers of their distinct words, and each word's hash, class and known count (-1: rare)."""

    sizes: np.ndarray
    numbers: np.ndarray
    words: np.ndarray

    @staticmethod
    def read(row: dict, model: Model) -> _Chunk:
        frequent = np.cumsum(_unpacked(row["frequent"], np.uint32))
        rare = np.cumsum(_unpacked(row["rare"], np.uint64), dtype=np.uint64).view(np.int64)
        codes, counts = np.concatenate([model.codes[frequent], rare]), np.concatenate([model.counts[frequent], np.full(len(rare), -1)])
        words = np.stack([codes, _unpacked(row["classes"], np.uint8).astype(np.int64), counts], axis=1)
        return _Chunk(*(_unpacked(row[c], np.int32) for c in ("sizes", "numbers")), words)

    def places(self) -> np.ndarray:
        return np.arange(len(self.numbers)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)

    def keys(self, width: int) -> list[np.ndarray]:
        """Hashes to count: bigram and trigram of each token; to ask for: rare words.

        Those of rare words are whole, all others so many bits wide.
        """
        codes = self.words[:, 0].view(np.uint64)
        word, place = codes[self.numbers], self.places()
        second, first = (np.where(place >= n, np.roll(word, n), np.uint64(0)) for n in (2, 1))
        hashes = [_feature(1, first, word), _feature(2, _feature(3, second, first), word)]
        bigrams, trigrams = (f >> np.uint64(64 - width) << np.uint64(64 - width) for f in hashes)
        return [bigrams, trigrams, codes[self.words[:, 2] < 0]]


def count_words(texts: DataFrame) -> DataFrame:
    """``code, ending, n``: occurrences of each word in the column ``text`` of bytes, ends included."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def out() -> pa.RecordBatch:
            words = list(held)
            codes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)
            endings = np.fromiter(map(_ending, words), np.int32, len(words))
            columns = [pa.array(codes), pa.array(endings), pa.array(list(held.values()), pa.int64())]
            held.clear()
            return pa.RecordBatch.from_arrays(columns, ["code", "ending", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.update(tokens(text.as_py()))
                if len(held) >= _HELD_WORDS:
                    yield out()
        yield out()

    parts = texts.mapInArrow(tally, "code long, ending int, n long")
    return parts.groupBy("code").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def frequent_words(words: DataFrame, most: int = FREQUENT) -> DataFrame:
    """The most frequent words, at most so many: all from some count on."""
    step = F.floor(F.log2("n") * 8)
    left, least = most, 0
    for r in words.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("step")).collect():
        left -= r.words
        if left < 0:
            least = r.step + 1
            break
    return words.filter(step >= least)


def learn(texts: DataFrame, updates: int = UPDATES) -> Model:
    """The model of the texts (a column ``text`` of bytes), but for its counts of word features."""
    spark = texts.sparkSession
    words = stored(count_words(texts))
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    end = word_code(END)
    n_texts = words.filter(F.col("code") == end).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    top = words.filter(F.col("code") != end).orderBy(F.desc("n"), "code").limit(HEADS - 1).collect()
    heads = {end: 0} | {r.code: i for i, r in enumerate(top, 1)}
    sizes = np.ones(CLASSES)
    for r in words.filter(~F.col("code").isin(list(heads))).groupBy("ending").agg((F.sum("n") + F.count(F.lit(1))).alias("size")).collect():
        sizes[r.ending] += r["size"]
    known = frequent_words(words).select("code", "n").toArrow().sort_by("code")
    model = Model(n_texts, total.n, total.v, heads, known["code"].to_numpy(), known["n"].to_numpy(), sizes)
    shared = spark.sparkContext.broadcast(model)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BASE**3 * CLASSES, np.int64)
        for _, run, lengths in _chunks(batches):
            numbers, table = _lexicon(shared.value).look_up(run)
            classes = table[numbers, 1]
            seen += np.bincount(_contexts(classes, lengths) * CLASSES + classes, minlength=len(seen))
        found = np.flatnonzero(seen)
        for at in range(0, len(found), 1 << 18):
            part = found[at : at + (1 << 18)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(seen[part])], ["place", "n"])

    # a place is a context and what follows it, in one number, to shuffle less
    places = texts.mapInArrow(follow, "place int, n long").groupBy("place").agg(F.sum("n").alias("n"))
    follows = stored(places.select(F.floor(F.col("place") / CLASSES).alias("context"), (F.col("place") % CLASSES).cast("long").alias("next"), "n"))

    def observed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURE_ROWS * CLASSES)
        for b in batches:
            context, following, n = (c.to_numpy() for c in b.columns)
            for rows in feature_rows(context).T:
                total += np.bincount(rows * CLASSES + following, n, len(total))
        yield pa.RecordBatch.from_arrays([pa.array([_packed(total.astype(np.float32).ravel())], pa.binary())], ["sums"])

    def summed(parts: DataFrame) -> np.ndarray:
        total = np.zeros(FEATURE_ROWS * CLASSES)
        for r in parts.collect():  # one row of 3 MB at most from each of 8 tasks
            total += _unpacked(r.sums, np.float32)
        return total.reshape(FEATURE_ROWS, CLASSES)

    # contexts are bounded in number, so a fixed number of tasks holds them and their sums at any size of the corpus
    seen = summed(follows.coalesce(8).mapInArrow(observed, "sums binary"))
    often = np.zeros(CLASSES)
    for r in follows.groupBy("next").agg(F.sum("n").alias("n")).collect():
        often[r.next] = r.n
    model.bias = np.log((often + 0.5) / (often.sum() + 0.5 * CLASSES)).astype(np.float32)
    contexts = stored(follows.groupBy("context").agg(F.sum("n").alias("n")))
    for _ in range(updates):
        state = spark.sparkContext.broadcast((model.weights, model.bias))

        def expected(batches: Iterator[pa.RecordBatch], state=state) -> Iterator[pa.RecordBatch]:
            total = np.zeros((FEATURE_ROWS, CLASSES))
            for b in batches:
                for at in range(0, b.num_rows, 1 << 14):
                    context, n = (c.to_numpy() for c in b.slice(at, 1 << 14).columns)
                    p = np.exp(class_log_probabilities(*state.value, context)) * n[:, None]
                    for rows in feature_rows(context).T:
                        order = np.argsort(rows, kind="stable")
                        own, first = np.unique(rows[order], return_index=True)
                        total[own] += np.add.reduceat(p[order], first)
            yield pa.RecordBatch.from_arrays([pa.array([_packed(total.astype(np.float32).ravel())], pa.binary())], ["sums"])

        believed = summed(contexts.coalesce(8).mapInArrow(expected, "sums binary"))
        # the gradient, in steps scaled by how often a feature occurs; five features share each prediction
        model.weights = model.weights + (2 / 5 * (seen - believed) / (seen + believed + 1)).astype(np.float32)
        state.unpersist()
    model.name = uuid.uuid4().hex
    return model


def _feature_counts(chunks: DataFrame, shared: Broadcast[Model]) -> DataFrame:
    """``chunk, part, n``: for each chunk the counts over all learnt texts of its distinct hashes, in parts by their upper bits."""
    # a task counts the hashes of about four chunks
    bits = max(3, chunks.count().bit_length() - 2)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            chunk = _Chunk.read(row, shared.value)
            learnt = np.repeat(np.array(row["learnt"], bool), chunk.sizes)
            *features, rare = chunk.keys(shared.value.width)
            every = _distinct(np.concatenate([*features, rare]))
            seen, times = np.unique(np.concatenate([f[learnt] for f in features]), return_counts=True)
            n = np.zeros(len(every), np.uint32)
            n[np.searchsorted(every, seen)] = times
            n[np.searchsorted(every, rare)] += np.bincount(chunk.numbers[learnt], minlength=len(chunk.words))[chunk.words[:, 2] < 0].astype(np.uint32)
            ends_at = np.searchsorted(every >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
            parts = [(p, a, b) for p, (a, b) in enumerate(zip(ends_at[:-1], ends_at[1:])) if b > a]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["chunk"]] * len(parts), pa.int64()), pa.array([p for p, _, _ in parts], pa.int32()),
                    pa.array([_packed(np.diff(every[a:b], prepend=np.uint64(0))) for _, a, b in parts], pa.binary()),
                    pa.array([_packed(n[a:b]) for _, a, b in parts], pa.binary()),
                ],
                ["chunk", "part", "keys", "n"],
            )

    def answer(part: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpacked(k.as_py(), np.uint64), dtype=np.uint64) for k in part["keys"]]
        every = np.concatenate(keys)
        order = np.argsort(every, kind="stable")
        every = every[order]
        first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
        n = np.concatenate([_unpacked(c.as_py(), np.uint32) for c in part["n"]])[order]
        total = np.empty(len(n), np.uint32)
        total[order] = np.repeat(np.add.reduceat(n, first, dtype=np.uint32), np.diff(np.append(first, len(n))))
        found = np.split(total, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"chunk": part["chunk"], "part": part["part"], "n": pa.array([_packed(f) for f in found], pa.binary())})

    asked = chunks.drop("ids").mapInArrow(ask, "chunk long, part int, keys binary, n binary")
    return asked.groupBy("part").applyInArrow(answer, "chunk long, part int, n binary")


def _corrected(guess: np.ndarray, chunk: _Chunk, found: list[np.ndarray], counts: np.ndarray, n_texts: int) -> np.ndarray:
    """Probabilities of all tokens, from guesses and the counts of the chunk's features."""
    *features, _ = found
    place, number = chunk.places(), chunk.numbers
    # each context is followed as often as it occurs
    followed = [np.where(place >= 1, counts[np.roll(number, 1)], n_texts), np.roll(features[0], 1)]
    for n, total, prior, least in zip(features, followed, PRIORS, (0, 1)):
        guess = np.where(place >= least, (n + prior * guess) / (total + prior), guess)
    return guess


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for each of the rows ``doc_id, text, learnt``.

    Scores are log10 probabilities of whole texts: by word counts alone, and by
    the model.  The rows marked as learnt are those that the model was learnt from;
    they score higher than new texts, as their own words are counted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    each = math.log10(model.n_tokens + model.n_words + 1)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, run, sizes in _chunks(batches):
            numbers, table = _lexicon(shared.value).look_up(run)
            # frequent words by their places in the model, then rare ones by their hashes, both as distances
            codes = table[numbers, 0]
            own, first = np.unique(codes, return_index=True)
            is_rare = table[numbers[first], 2] < 0
            order = np.argsort(is_rare, kind="stable")
            rank = np.empty(len(own), np.int32)
            rank[order] = np.arange(len(own), dtype=np.int32)
            frequent, rare = np.searchsorted(shared.value.codes, own[~is_rare]), own[is_rare].view(np.uint64)
            ids, learnt = zip(*rows)
            data = [
                sizes.astype(np.int32), rank[_places(codes)], np.diff(frequent, prepend=0).astype(np.uint32),
                np.diff(rare, prepend=np.uint64(0)), table[numbers[first[order]], 1].astype(np.uint8),
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().int >> 65]), pa.array([ids], pa.list_(pa.int64())), pa.array([learnt], pa.list_(pa.bool_())), *(pa.array([_packed(d)], pa.binary()) for d in data)],
                ["chunk", "ids", "learnt", "sizes", "numbers", "frequent", "rare", "classes"],
            )

    def score(texts: pa.Table, counted: pa.Table) -> pa.Table:
        m, row = shared.value, texts.to_pylist()[0]
        chunk = _Chunk.read(row, m)
        keys = chunk.keys(m.width)
        n = np.concatenate([_unpacked(c.as_py(), np.uint32) for c in counted.sort_by("part")["n"]]).astype(np.int64)
        found = np.split(n[_places(np.concatenate(keys))], np.cumsum([len(k) for k in keys])[:-1])
        _, word_classes, counts = chunk.words.T.copy()
        counts[counts < 0] = found[2]
        classes, times_seen = word_classes[chunk.numbers], counts[chunk.numbers]
        contexts, place = np.unique(_contexts(classes, chunk.sizes), return_inverse=True)
        # in parts, as a chunk may hold many contexts
        logs = np.concatenate([class_log_probabilities(m.weights, m.bias, contexts[i : i + (1 << 14)]) for i in range(0, len(contexts), 1 << 14)])
        in_class = np.where(classes >= HEADS, (times_seen + 1) / m.class_sizes[classes], 1)
        own = np.log10(_corrected(np.exp(logs[place, classes]) * in_class, chunk, found, counts, m.n_texts))
        starts = np.cumsum(chunk.sizes) - chunk.sizes
        return pa.table({
            "doc_id": pa.array(row["ids"], pa.int64()), "n_tokens": chunk.sizes.astype(np.int64),
            "n_known": np.add.reduceat((times_seen > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(np.log10(times_seen + 1.0), starts) - chunk.sizes * each, "score": np.add.reduceat(own, starts),
        })

    rows = docs.select("doc_id", "learnt", text_bytes("text").alias("text"))
    kind = "chunk long, ids array<long>, learnt array<boolean>, sizes binary, numbers binary, frequent binary, rare binary, classes binary"
    chunks = stored(rows.mapInArrow(number, kind))
    return chunks.groupBy("chunk").cogroup(_feature_counts(chunks, shared).groupBy("chunk")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores of all documents, learnt from those outside the held-out seventh.

    Null texts are empty, of one token: their end.  Rows without an id count as
    learnt from; repeated rows each keep a row and count each time.
    """
    held_out = F.coalesce(id_remainder("doc_id", 7) == 2, F.lit(False))
    model = learn(docs.filter(~held_out).select(text_bytes("text").alias("text")))
    return score_texts(docs.select("doc_id", "text", (~held_out).alias("learnt")), model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def score_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_documents(read(spark, tables_dir, "documents"))
