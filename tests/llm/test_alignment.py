"""Token links and groups against a walk over every byte."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from helpers import empty, odd, prose
from tokenizers import Tokenizer, pre_tokenizers

from thermograph.llm.alignment import Alignment, Incidence
from thermograph.llm.jobs import aligned_tokenizers


def test_products_equal_dense_ones():
    rng = np.random.default_rng(1)
    a, b = (rng.random(s) < 0.3 for s in ((30, 17), (17, 23)))
    sparse = lambda m: Incidence(np.concatenate([[0], np.cumsum(m.sum(axis=1))]), np.nonzero(m)[1], m.shape[1])
    out = np.zeros((30, 23), int)
    for i, j, n in sparse(a).times(sparse(b)):
        out[i, j] = n
    assert (out == a.astype(int) @ b.astype(int)).all()
    assert (sparse(a).row_work(sparse(b)) == (a.astype(int) @ b.astype(int)).sum(axis=1)).all()


def test_links_and_groups():
    aligned = Alignment(np.array([1, 2, 3, 2]), np.array([3, 1, 4]))
    links = [tuple(map(int, x)) for part in aligned.links() for x in zip(*part)]
    assert links == [(0, 0, 1), (1, 0, 2), (2, 1, 1), (2, 2, 2), (3, 2, 2)]
    shared = [tuple(map(int, x)) for part in aligned.group_links() for x in zip(*part)]
    assert shared == [(0, 0, 1), (1, 0, 1), (2, 1, 1), (2, 2, 1), (3, 1, 1), (3, 2, 1)]
    assert aligned.n_group_links().sum() == len(shared)


@pytest.fixture(scope="module")
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def owners(tokens):
    """The token that holds each byte, and the places where tokens end."""
    owner = [i for i, t in enumerate(tokens) for _ in t]
    return owner, {n for n in range(1, len(owner) + 1) if n == len(owner) or owner[n] != owner[n - 1]}


def expected(texts, libraries):
    a, b = libraries
    byte_of = {c: i for i, c in enumerate(_byte_characters())}
    found = []
    for text in texts:
        whole = f" {text}".encode()
        e = a.encode(f" {text or ''}", add_special_tokens=False)
        a_ids = e.ids
        a_tokens = [bytes(byte_of[c] for c in t) if t != "<|endoftext|>" else t.encode() for t in e.tokens]
        b_ids = b.encode(text or "")
        b_tokens = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                    for i, p in zip(b_ids, b.id_to_piece(b_ids))]
        if not text or b"".join(a_tokens) != whole or b"".join(b_tokens) != whole:
            found.append(None)
            continue
        (a_at, a_ends), (b_at, b_ends) = owners(a_tokens), owners(b_tokens)
        links = Counter((a_ids[i], b_ids[j]) for i, j in set(zip(a_at, b_at)))
        groups, start = [], 0
        for end in sorted(a_ends & b_ends):
            own = [",".join(str(ids[i]) for i in sorted(set(at[start:end]))) for ids, at in ((a_ids, a_at), (b_ids, b_at))]
            groups.append("|".join(own))
            start = end
        found.append((len(a_ids), len(b_ids), groups, links))
    counts = Counter(pair for f in found if f for pair in f[3])
    best = Counter()
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    for f in found:
        if f is None:
            yield 0, 0, 0, 0, 0, 0, ""
        else:
            yield (f[0], f[1], len(f[2]), f[3].total(), sum(n for p, n in f[3].items() if counts[p] == best[p[0]]),
                   sum(n * counts[p] for p, n in f[3].items()), hashlib.sha256(";".join(f[2]).encode()).hexdigest())


def _byte_characters():
    """The character that stands for each byte, as the library shows texts that hold it."""
    shown = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    out = ["\0"] * 256
    for text in map(chr, [*range(2048), *range(2048, 0xD800, 4096), *range(0xE000, 0x110000, 4096)]):
        for b, c in zip(text.encode(), shown.pre_tokenize_str(text)[0][0], strict=True):
            out[b] = c
    return out


def test_job_matches_a_walk_over_bytes(spark, scratch_dir, libraries):
    rng = random.Random(6)
    texts = [prose(rng, rng.randrange(80)) for _ in range(60)]
    texts += ["The quick brown fox\n\njumps  over", "naïve café – résumé", "漢字 and 😀", "<|endoftext|> <s> </s> <unk> <0x0A>",
              " leading", "trailing ", "\t\ttabs\r\n", "a" * 3000, "▁ is not a space", "é", None, "", " ", "1234567890 " * 400, "a" + " " * 1_000_000 + "b"]
    texts += texts[:5]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(
        f"{scratch_dir}/documents.parquet")
    rows = {r.doc_id: tuple(r)[1:8] for r in aligned_tokenizers(spark, scratch_dir).collect()}
    for i, want in enumerate(expected(texts, libraries)):
        assert rows[i] == want, (i, (texts[i] or "")[:50])


def test_odd_rows_and_empty_tables(spark, scratch_dir):
    for name, docs in (("odd", odd(spark)), ("empty", empty(spark))):
        docs.write.parquet(f"{scratch_dir}/{name}/documents.parquet")
        assert aligned_tokenizers(spark, f"{scratch_dir}/{name}").count() == docs.count()
