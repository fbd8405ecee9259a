import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clicksift.llm import token_files as tf
from clicksift.llm.elias_fano import EliasFano

SCHEMA = "start string, text string, doc_id long"


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5], [2**64 - 1], [0, 2**63, 2**64 - 1], range(5000), [7] * 3000 + [10**12] * 3000])
def test_elias_fano_returns_every_number(values):
    expected = np.array(list(values), np.uint64)
    held, rest = EliasFano.read(memoryview(EliasFano.encode(expected).tobytes() + b"more"))
    assert bytes(rest) == b"more"
    assert (held.select(np.arange(len(expected))) == expected).all()
    some = np.random.default_rng(0).integers(0, max(1, len(expected)), 20 if len(expected) else 0)
    assert (held.select(some) == expected[some]).all()


def test_elias_fano_is_small():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 1000, 50_000))
    assert len(EliasFano.encode(ends).tobytes()) * 8 < 50_000 * (np.log2(500) + 2.5)


#: Made-up texts around every kind of white space, with the end mark's name and unusual letters.
TEXTS = [None, "", " ", "a", "a  b\n\n c\t\td ", " x", "it's  we'll\n", "naïve café à la carte now \u0085 x", "<|endoftext|> <|endoftext|>b", "a<|endoftext", "|>we'll've'sup it''s I'M x2y 3.14e-5 a×b÷c", "\x1c \x1f a\r\n b",
         "日本語 テキスト 日本", "!!!  ... \n\n\n", "é  é\n é", "word " * 40_000, "x" * 3000, "👩‍👩‍👧 👍🏽  ok"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_files_hold_every_text_in_order(spark, scratch, name):
    rows = [("", text, (-1) ** i * i * 10**17) for i, text in enumerate(TEXTS)] + [("", "no id", None), ("", None, None), ("", "again", 0), ("", "again", 0)]
    tf.write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(4), f"{scratch}/tokens", tokenizer_file(name), 7, file_tokens=50)
    found = tf.read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = sorted((key is not None, key or 0, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]) for _, text, key in rows)
    assert sorted((r.doc_id is not None, r.doc_id or 0, np.frombuffer(r.tokens, "<u4").tolist()) for r in found) == expected
    assert [(r.doc_id is not None, r.doc_id or 0) for r in found] == [e[:2] for e in expected]
    at = 0
    for r in found:
        assert (r.start, r.n_tokens * 4) == (at, len(r.tokens))
        at += r.n_tokens


def test_listing_of_the_documents_table(spark, small_dir):
    found = {r.doc_id: r for r in tf.document_tokens(spark, small_dir).collect()}
    tokenizer, at = Tokenizer.from_file(tokenizer_file()), 0
    for row in spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(found[row.doc_id]) == (row.doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_empty_table(spark, scratch):
    tf.write_token_files(spark.createDataFrame([], SCHEMA), f"{scratch}/tokens", tokenizer_file(), 0)
    assert tf.read_token_files(spark, f"{scratch}/tokens").collect() == []
