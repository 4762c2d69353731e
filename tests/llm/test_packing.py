"""Packed sequences: every document is read back whole, and few sequences are used."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from revlens.llm import packing
from tests.llm.corpus import LONG, corpus


def slow_best_fit(lengths, size):
    left = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, space in enumerate(left) if space >= n]
        if fits:
            i = min(fits, key=lambda i: left[i])
            left[i] -= n
        else:
            left.append(size - n)
    return sorted(left)


@pytest.mark.parametrize("size, least", [(50, 1), (64, 1), (63, 20), (1, 1), (97, 0)])
def test_best_fit_decreasing(size, least):
    rng = random.Random(size)
    lengths = [rng.randint(least, size) for _ in range(400)]
    placed = packing.best_fit_decreasing(lengths, size)
    assert sorted(i for s in placed for i in s) == list(range(400))
    assert sorted(size - sum(lengths[i] for i in s) for s in placed) == slow_best_fit(lengths, size)
    assert packing.best_fit_decreasing([], size) == []


def expected_pieces(texts, size):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer_file())
    for doc_id, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for i in range(0, len(ids), size):
            part = ids[i : i + size]
            yield str(doc_id), i // size, i, len(part), zlib.crc32(np.array(part, "<u4").tobytes())


def test_pieces_read_back(spark):
    texts = [
        None, "", " \n\t", "Hello, world!", "it's DON'T we'll", LONG, "two parts\x1cthree four\x0bfive", "<|endoftext|> in a text",
        "a<|startoftext|>b", "été É", "İstanbul ΣΣ 12345 3.14", "same", "same", "emoji \U0001f600\U0001f600!", "x" * 3000,
    ]
    texts = [*enumerate(texts), (None, "no id"), (None, "no id"), (3, "again"), *((100 + i, "word " * i) for i in range(60))]
    sequences, dtype = packing.pack_documents(corpus(spark, texts), packing.default_tokenizer_file(), max_tokens=64)
    rows = packing.packed_pieces(sequences, dtype).collect()
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(expected_pieces(texts, 64))
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(by_sequence) <= 1 + len(slow_best_fit([r.length for r in rows], 64))


def test_loose_sequences_of_many_tasks_are_packed_again(spark):
    docs = corpus(spark, ["word " * 20] * 64).repartition(16)
    sequences, _ = packing.pack_documents(docs, packing.default_tokenizer_file(), max_tokens=64 * 21)
    assert [r.n_tokens for r in sequences.collect()] == [64 * 21]


def test_batches_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(packing, "BATCH_PIECES", 7)
    pieces = [(i, 0, 0, b"ab") for i in range(20)]
    monkeypatch.setattr("pyspark.TaskContext.get", lambda: type("Task", (), {"partitionId": lambda self: 3})())
    batches = list(packing._packed(iter(pieces), 4, 2, 0))
    assert [sum(len(p) for p in b.column("pieces").to_pylist()) for b in batches] == [7, 7, 6]


def test_no_documents(spark):
    sequences, dtype = packing.pack_documents(corpus(spark, []), packing.default_tokenizer_file())
    assert packing.packed_pieces(sequences, dtype).collect() == []
