"""Encoding, decoding and counting against the ``tokenizers`` library."""

import os
import random

import numpy as np
import pytest
from helpers import documents, empty, odd, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thermograph.llm.bpe import BpeTokenizer, decoder, encoder, read_spec
from thermograph.llm.token_counts import count_tokens

TEXTS = ["Hello, World's   10 apples", "", None, " \n ", "<|endoftext|>a<|startoftext|> <|endoftext", "ΑΣ ΟΔΟΣ İstanbul é ﬁ",
         "ab" * 3000, "a" * 777, "日本語 текст 🙂🙂 x\x85y\x1cz", prose(random.Random(1), 500), "I'LL don't they've '''"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_ids_and_text_match_the_library(library):
    own = BpeTokenizer(read_spec())
    for text, ids in zip(TEXTS, own.encode(TEXTS), strict=True):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_columns_and_counts(spark, library):
    docs, spec = documents(spark, TEXTS), read_spec()
    ids = docs.withColumn("ids", encoder(docs, spec)("text"))
    rows = ids.select("doc_id", F.length("ids").alias("n"), decoder(docs, spec)("ids").alias("back")).collect()
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    assert {r.doc_id: (r.n, r.back) for r in rows} == {
        i: (4 * len(e), library.decode(e, skip_special_tokens=False)) for i, e in enumerate(expected)}
    for frequent in (5, 50_000):
        counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, spec, frequent).collect()}
        assert counts == {i: (len((t or "").encode()), len(e)) for i, (t, e) in enumerate(zip(TEXTS, expected, strict=True))}


def test_odd_rows_and_empty_tables(spark):
    assert count_tokens(odd(spark), read_spec()).count() == odd(spark).count()
    assert count_tokens(empty(spark), read_spec()).count() == 0
