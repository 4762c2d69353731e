import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from revlens.llm import elias_fano, token_files
from revlens.llm.common import new_folder
from tests.llm.corpus import LONG, corpus


@pytest.mark.parametrize("values", [[], [0], [7, 7, 7], list(range(2000)), [0, 1, 1 << 40, (1 << 63) + 5], [3] * 300 + [10**9]])
def test_elias_fano_round_trip(values):
    coded = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.uint64)))
    assert coded.to_array().tolist() == values
    assert [coded.select(i) for i in range(len(values))] == values


def test_elias_fano_is_small():
    ends = np.cumsum(np.random.default_rng(1).integers(100, 2000, 10_000))
    assert len(elias_fano.encode(ends)) < 10_000 * 2


@pytest.mark.parametrize("special_as_text", [False, True])
def test_files_hold_the_ids_of_whole_texts(spark, special_as_text):
    texts = ["Plain words, and more.\nNext line: a's b", None, "", "  two  blanks \n\n", "été naïve 12.5 <|endoftext|>\tx", "end<|endoftext|>here, or <|endoftext|>", LONG, "a", "a ", "\nb"]
    docs = corpus(spark, [*texts, (3, "same id"), (None, "no id"), (-5, "below zero")])
    file = token_files.default_tokenizer_file()
    folder = new_folder(spark, "tokens")
    token_files.write_token_files(docs, folder, file, block_tokens=50, special_as_text=special_as_text)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    plain = Tokenizer.from_file(file)
    plain.encode_special_tokens = special_as_text
    want = sorted(((r.doc_id, plain.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in got] == [i for i, _ in want]
    crcs = lambda rows: sorted((str(i), n, c) for i, n, c in rows)
    assert crcs((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == crcs((i, len(t), zlib.crc32(np.array(t, "<u4").tobytes())) for i, t in want)
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()


def test_no_documents(spark):
    assert token_files.token_index(corpus(spark, []), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect() == []


def test_words_of_latin_letters_are_encoded_by_the_model_alone(monkeypatch):
    with open(token_files.default_tokenizer_file(), encoding="utf-8") as f:
        spec = f.read()
    coder, library = token_files.Encoder(spec), Tokenizer.from_str(spec)
    letters = [c for c in map(chr, range(0xAA, 0x250)) if c.isalpha()]
    text = " ".join(["Élan", *letters, *(f"a{c}b, {c}{c}c\n{c}t" for c in letters), "été.\nÜber"])
    want = library.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(coder, "ids", None)  # the slower way, for a word with its surroundings
    assert np.frombuffer(coder.encode(text), f"<u{coder.width}").tolist() == want
