"""Packing of tokenized documents into training sequences of one length.

Every task encodes its documents and packs them by best-fit decreasing: the
longest piece goes first, each into the open sequence that it fills best.  That
sequence is found in logarithmic time by a segment tree over the space left in
the open ones.  Nothing is shuffled for it, and a task holds a bounded number of
tokens at a time.

The few sequences that stay partly empty are taken apart again, their pieces
dealt over fewer tasks at random and packed once more.  That also helps where
neighbouring documents are of one length and leave gaps that others could fill.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import read, stored, text_bytes

MAX_TOKENS = 4096
# A task packs so many tokens or pieces at a time.
BATCH_TOKENS = 1 << 23
BATCH_PIECES = 200_000
# Sequences with a larger share of empty places are packed again.
EMPTY_SHARE = 1 / 256
# Words whose ids a worker remembers before it starts anew.
REMEMBERED_WORDS = 600_000

_MARKS = {b".", b",", b";", b":", b"!", b"?"}
# Byte-level models write a byte as the letter of its number, and those without a visible one as letters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}

_SEQUENCES = "sequence_id long, n_tokens int, ids binary, pieces array<struct<doc_id: long, piece: int, start: long, offset: int, length: int>>"
_PIECE_TYPE = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("offset", pa.int32()), ("length", pa.int32())])


class OpenSpace:
    """A segment tree over space left: counts the open sequences that have so much of it."""

    def __init__(self, most: int):
        self._leaves = 1 << most.bit_length()
        self._count = [0] * (2 * self._leaves)

    def add(self, space: int, n: int) -> None:
        """``n`` more sequences have just ``space`` left; negative: fewer."""
        node = space + self._leaves
        while node:
            self._count[node] += n
            node >>= 1

    def tightest(self, needed: int) -> int | None:
        """The least space of any open sequence that has at least ``needed``."""
        node = needed + self._leaves
        while not self._count[node]:
            # up until there is an unseen part on the right, then into it
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._count[2 * node] else 2 * node + 1
        return node - self._leaves


def best_fit_decreasing(lengths: list[int], max_tokens: int) -> list[list[int]]:
    """Indexes of ``lengths`` by sequence, each sequence of ``max_tokens`` at most."""
    space, having, sequences = OpenSpace(max_tokens), defaultdict(list), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        left = space.tightest(lengths[i])
        if left is None:
            left, at = max_tokens, len(sequences)
            sequences.append([i])
        else:
            at = having[left].pop()
            space.add(left, -1)
            sequences[at].append(i)
        having[left - lengths[i]].append(at)
        space.add(left - lengths[i], 1)
    return sequences


class WordIds(dict):
    """Token ids, as bytes of 16 or 32-bit integers, of the words of a text split at ASCII blanks.

    Right for tokenizers that drop blanks and never join what they part, which
    ``by_word`` tells; others encode whole texts.
    """

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(spec)
        self._model = self._tokenizer.model
        self.dtype = np.dtype("H" if self._tokenizer.get_vocab_size() <= 1 << 16 else "I")
        parts = json.loads(spec)
        steps = ((parts.get("normalizer") or {}).get("normalizers") or ())
        splits = ((parts.get("pre_tokenizer") or {}).get("pretokenizers") or ({},))
        self.by_word = (
            {s["type"] for s in steps} == {"NFC", "Replace", "Lowercase"}
            and [s["pattern"] for s in steps if s["type"] == "Replace"] == [{"Regex": r"\s+"}]
            and splits[0].get("type") == "Split" and splits[0].get("behavior") == "Removed" and splits[0].get("invert")
            and r"[\p{L}]+" in splits[0]["pattern"].get("Regex", "") and r"[^\s\p{L}\p{N}]+" in splits[0]["pattern"].get("Regex", "")
            and splits[-1].get("type") == "ByteLevel" and not splits[-1].get("add_prefix_space")
        )

    def _pack(self, ids: list[int]) -> bytes:
        return array(self.dtype.char, ids).tobytes()

    def _whole(self, text: bytes) -> bytes:
        return self._pack(self._tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids)

    def _word(self, word: bytes) -> bytes:
        if word.isalpha():  # ASCII letters
            return self._pack([t.id for t in self._model.tokenize(word.lower().decode())])
        text = word.decode("utf-8", "replace")
        if word[-1:] in _MARKS and text[-2:-1].isalpha():
            return self[word[:-1]] + self[word[-1:]]
        if text.isalpha() and text.lower() == text and unicodedata.is_normalized("NFC", text):
            return self._pack([t.id for t in self._model.tokenize(word.decode("latin-1").translate(_BYTE_LETTERS))])
        return self._whole(word)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids = self._word(word)
        return ids

    def encode(self, text: bytes) -> bytes:
        if not self.by_word:
            return self._whole(text)
        # special tokens are found before the tokenizer turns to lower case
        return b"".join(map(self.__getitem__, (text if b"<|" in text else text.lower()).split()))


_word_ids: dict[int, WordIds] = {}


def _encoder(spec: str) -> WordIds:
    """One encoder for each tokenizer in a worker, which keeps its words between tasks."""
    key = zlib.crc32(spec.encode())
    if key not in _word_ids:
        _word_ids[key] = WordIds(spec)
    return _word_ids[key]


def _cut(batches: Iterator[pa.RecordBatch], encoder: WordIds, end_id: int | None, max_tokens: int) -> Iterator[tuple]:
    """Pieces (doc_id, piece, start, ids) of the documents in ``batches`` of id and text."""
    end = b"" if end_id is None else np.array(end_id, encoder.dtype).tobytes()
    step = max_tokens * encoder.dtype.itemsize
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encoder.encode(text.as_py() or b"") + end
            for i, at in enumerate(range(0, max(len(ids), 1), step)):
                yield doc_id, i, i * max_tokens, ids[at : at + step]


def _packed(pieces: Iterator[tuple], max_tokens: int, width: int, again: int) -> Iterator[pa.RecordBatch]:
    """The sequences of a task's pieces; ``again``, 0 or 1, tells the numbers of both rounds apart."""
    from pyspark import TaskContext

    first, made = TaskContext.get().partitionId() << 32, 0
    batch, tokens = [], 0

    def sequences() -> Iterator[pa.RecordBatch]:
        nonlocal made
        placed = best_fit_decreasing([len(p[3]) // width for p in batch], max_tokens)
        for k in range(0, len(placed), 512):
            some = placed[k : k + 512]
            rows = []
            for members in some:
                offset, parts = 0, []
                for doc_id, piece, start, ids in map(batch.__getitem__, members):
                    length = len(ids) // width
                    parts.append({"doc_id": doc_id, "piece": piece, "start": start, "offset": offset, "length": length})
                    offset += length
                rows.append(((first + made << 1) + again, offset, b"".join(batch[i][3] for i in members), parts))
                made += 1
            numbers, sizes, ids, parts = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.int64()), pa.array(sizes, pa.int32()), pa.array(ids, pa.binary()), pa.array(parts, pa.list_(_PIECE_TYPE))],
                ["sequence_id", "n_tokens", "ids", "pieces"],
            )

    for piece in pieces:
        batch.append(piece)
        tokens += len(piece[3]) // width
        if tokens >= BATCH_TOKENS or len(batch) >= BATCH_PIECES:
            yield from sequences()
            batch, tokens = [], 0
    yield from sequences()


def pack_documents(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = MAX_TOKENS, end_id: int | None = 1, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, np.dtype]:
    """Packed sequences of all documents, and the number type of their ids.

    One row per sequence: ``sequence_id, n_tokens, ids, pieces``.  ``ids`` are the
    token ids side by side; ``pieces`` tells what they come from: ``doc_id``, the
    ``piece`` of it from 0, its ``start`` in the document, its ``offset`` here and
    its ``length``.  ``end_id`` closes each document.  Only documents of more than
    ``max_tokens`` are cut.  A null text is empty; rows without an id and repeated
    rows are documents like others.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    spec, dtype = docs.sparkSession.sparkContext.broadcast(content), WordIds(content).dtype
    width = dtype.itemsize

    def encode_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed(_cut(batches, _encoder(spec.value), end_id, max_tokens), max_tokens, width, 0)

    def pack_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed((row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))), max_tokens, width, 1)

    packed = stored(docs.select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text")).mapInArrow(encode_and_pack, _SEQUENCES))
    is_full = F.col("n_tokens") >= max_tokens * (1 - EMPTY_SHARE)
    loose = packed.filter(~is_full)
    n_tokens, n_pieces = loose.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum(F.size("pieces")), F.lit(0))).first()
    tasks = 1 + int(max(n_tokens / BATCH_TOKENS, n_pieces / BATCH_PIECES))
    pieces = loose.select("ids", F.explode("pieces").alias("p")).select(
        "p.doc_id", "p.piece", "p.start", F.substring("ids", F.col("p.offset") * width + 1, F.col("p.length") * width).alias("ids")
    )
    again = stored(pieces.repartition(tasks).mapInArrow(pack_again, _SEQUENCES))
    return packed.filter(is_full).unionByName(again), dtype


def packed_pieces(sequences: DataFrame, dtype: np.dtype) -> DataFrame:
    """One row per piece, read back from its sequence, with the crc32 of its ids as 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for sequence_id, ids, pieces in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                ids = np.frombuffer(ids.as_py(), dtype).astype("<u4")
                for p in pieces:
                    crc = zlib.crc32(ids[p["offset"] : p["offset"] + p["length"]].tobytes())
                    rows.append((p["doc_id"], p["piece"], p["start"], p["length"], crc, sequence_id, p["offset"]))
            if rows:
                columns = zip(*rows)
                types = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return sequences.select("sequence_id", "ids", "pieces").mapInArrow(digest, schema)


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packed_pieces(*pack_documents(read(spark, tables_dir, "documents"), default_tokenizer_file()))
