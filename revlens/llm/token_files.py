"""Token-id files for training: concatenated ids with Elias-Fano document boundaries.

A folder holds many files of one block each.  A block is a run of documents
in ascending id order::

    header | document ids | document boundaries | token ids

Document ids (as distances from the first) and boundaries (token offsets in
the block) are Elias-Fano coded, so an offset is found in near-minimal space.
Token ids are little-endian 16-bit integers where the vocabulary allows it,
32-bit ones otherwise.  Files are written by Spark's text writer, one block a
record, which gives them its commit protocol on any file system; the writer's
line end is the last byte of a file and not part of the block.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm import elias_fano
from revlens.llm.common import new_folder, read, stored, text_bytes

MAGIC = b"TOKBLK01"
# magic; partition; block in it; documents; those without an id (they come first); tokens; bytes a token; first id; bytes of both codes
_HEAD = struct.Struct("<8sIIQQQBqQQ")
# A block ends with the document that brings it to so many tokens.
BLOCK_TOKENS = 1 << 21
# Words whose ids a worker remembers, and as many older ones; those not met again are forgotten.
REMEMBERED_WORDS = 150_000
_TWO_BLANKS = re.compile(r"\s\s")
# Byte-level models write each byte as a letter: printable ones as themselves, the others from U+0100 on.
_BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}


class Encoder:
    """Token ids of whole texts by a ``tokenizers`` file, as bytes.

    A byte-level tokenizer that splits at words gives a text the ids of its
    words in a row, so those of repeated words are remembered.  Texts with two
    blanks side by side or a blank in front, and other kinds of tokenizers,
    are encoded whole.  A special token's string in a text becomes that token,
    as in the library, unless ``plain`` makes it text like any other.
    """

    def __init__(self, spec: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.encode_special_tokens = plain
        self.width = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        parts = json.loads(spec)
        split = parts.get("pre_tokenizer") or {}
        self._by_word = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not parts.get("normalizer")
            and all(t["special"] for t in parts.get("added_tokens", ()))
        )
        self._special = [] if plain else [t["content"] for t in parts.get("added_tokens", ())]
        self._model = self._tokenizer.model
        self._words = _Words(self)

    def _packed(self, ids: list[int]) -> bytes:
        return array("H" if self.width == 2 else "I", ids).tobytes()

    def ids(self, text: str) -> bytes:
        return self._packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def word_ids(self, word: str) -> bytes:
        """Ids of a word of Latin letters, with the blank before it if it has one."""
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return self._packed([t.id for t in self._model.tokenize(letters.replace(" ", "\u0120"))])

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if not self._by_word or text[0].isspace() or _TWO_BLANKS.search(text) or any(s in text for s in self._special):
            return self.ids(text)
        # a line break in front makes the first word like any other that begins a line; its id is cut off
        words = ("\n" + text).replace("\n", " \n").split(" ")[1:]
        return b"".join(map(self._words.__getitem__, words))[self.width :]


def _is_latin(word: str) -> bool:
    return word.isalpha() and (word.isascii() or max(word) < "\u0250")


class _Words(dict):
    """Ids of words as they stand after a blank, or at the start of a line with its break."""

    def __init__(self, encoder: Encoder):
        self._encoder = encoder
        self._older: dict[str, bytes] = {}
        self._marks = {mark: encoder.ids(mark) for mark in ".,;:!?\n"}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self._older = dict(self)
            self.clear()
        if word in self._older:
            found = self._older[word]
        elif word[-1:] in self._marks and word[-2:-1].isalpha():  # a mark after a letter is encoded by itself
            found = self[word[:-1]] + self._marks[word[-1]]
        elif _is_latin(word):
            found = self._encoder.word_ids(" " + word)
        elif word[:1] == "\n" and _is_latin(word[1:]):  # a line break before a letter is encoded by itself
            found = self._marks["\n"] + self._encoder.word_ids(word[1:])
        else:
            found = self._encoder.ids(word if word[:1] == "\n" else " " + word)
        self[word] = found
        return found


_encoders: dict[tuple[int, bool], Encoder] = {}


def _encoder(spec: str, plain: bool) -> Encoder:
    """One encoder for each tokenizer in a worker, which keeps its words between tasks."""
    key = zlib.crc32(spec.encode()), plain
    if key not in _encoders:
        _encoders[key] = Encoder(spec, plain)
    return _encoders[key]


def pack_block(part: int, number: int, ids: list[int | None], tokens: list[bytes], width: int) -> bytes:
    """A block of documents whose ids ascend, those without an id first."""
    missing = sum(i is None for i in ids)
    known = np.array(ids[missing:], dtype=np.int64)
    first = int(known[0]) if len(known) else 0
    # unsigned distance, right for any pair of 64-bit ids
    id_code = elias_fano.encode(known.view(np.uint64) - np.int64(first).astype(np.uint64))
    ends = np.cumsum([0, *(len(t) // width for t in tokens)])
    bounds = elias_fano.encode(ends)
    head = _HEAD.pack(MAGIC, part, number, len(ids), missing, int(ends[-1]), width, first, len(id_code), len(bounds))
    return b"".join([head, id_code, bounds, *tokens])


class Block:
    """One block: its documents' ids, boundaries and token ids."""

    def __init__(self, data: bytes):
        magic, self.part, self.number, self.n_docs, missing, self.n_tokens, width, first, n_ids, n_bounds = _HEAD.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token block")
        at = _HEAD.size
        distance = elias_fano.EliasFano(data[at : at + n_ids]).to_array()
        known = (distance + np.int64(first).astype(np.uint64)).view(np.int64)
        self.ids: list[int | None] = [None] * missing + known.tolist()
        self.bounds = elias_fano.EliasFano(data[at + n_ids : at + n_ids + n_bounds])
        self.tokens = np.frombuffer(data, f"<u{width}", self.n_tokens, at + n_ids + n_bounds)

    def document(self, i: int) -> np.ndarray:
        """Token ids of the i-th document, found through the boundaries alone."""
        return self.tokens[self.bounds.select(i) : self.bounds.select(i + 1)]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int | None = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_tokens: int = BLOCK_TOKENS,
    special_as_text: bool = False,
) -> None:
    """Encode every whole text and write the ids in ascending id order to a new folder.

    A null text is empty; ``end_id`` closes each document.  Rows without an id
    come first, rows that share one follow each other.  Every task gets a range
    of ids and holds one block at a time; the range also runs over a hash of
    the text, so that rows with one id or none spread like others.

    A text that holds the string of a special token gets that token.  Where texts
    come from strangers, ``special_as_text`` keeps them from ending a document.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, coder = TaskContext.get().partitionId(), _encoder(spec.value, special_as_text)
        end = b"" if end_id is None else int(end_id).to_bytes(coder.width, "little")
        number, size, ids, tokens = 0, 0, [], []

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([pack_block(part, number, ids, tokens, coder.width)], pa.binary())], ["block"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                tokens.append(coder.encode((text.as_py() or b"").decode("utf-8", "replace")) + end)
                size += len(tokens[-1]) // coder.width
                if size >= block_tokens:
                    yield block()
                    number, size, ids, tokens = number + 1, 0, [], []
        if ids:
            yield block()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text"))
    placed = rows.withColumn("spread", F.xxhash64("text")).repartitionByRange("id", "spread").sortWithinPartitions("id", "spread")
    blocks = placed.select("id", "text").mapInArrow(encode, "block binary")
    blocks.select(F.col("block").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).text(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document in the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    unsigned crc32 of its ids as little-endian 32-bit integers.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                block = Block(content.as_py())
                bounds = block.bounds.to_array().astype(np.int64)
                crc = [zlib.crc32(block.tokens[a:b].astype("<u4").tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
                n = block.n_docs
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block.ids, pa.int64()), pa.array([block.part] * n, pa.int32()), pa.array([block.number] * n, pa.int32()),
                     pa.array(bounds[:-1]), pa.array(np.diff(bounds)), pa.array(crc, pa.int64())],
                    ["doc_id", "part", "block", "offset", "n_tokens", "ids_crc32"],
                )

    files = spark.read.format("binaryFile").load(folder).select("content")
    docs = stored(files.mapInArrow(digest, "doc_id long, part int, block int, offset long, n_tokens long, ids_crc32 long"))
    blocks = docs.groupBy("part", "block").agg(F.sum("n_tokens").alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # one row for each partition of the writing job, then one for each block of a partition
    parts = blocks.groupBy("part").agg(F.sum("n").alias("n")).select("part", before(Window.orderBy("part")).alias("part_start"))
    starts = blocks.select("part", "block", before(Window.partitionBy("part").orderBy("block")).alias("block_start")).join(parts, "part")
    return docs.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("part_start") + F.col("block_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_index(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` as token files to the shared folder and return their index, read back."""
    folder = new_folder(docs.sparkSession, "tokens")
    write_token_files(docs, folder, tokenizer_file or default_tokenizer_file())
    return read_token_files(docs.sparkSession, folder)


def token_index_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_index(read(spark, tables_dir, "documents"))
