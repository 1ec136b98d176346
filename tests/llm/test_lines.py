"""Frequent lines against a count of every line."""

import hashlib
import random
import re
from collections import defaultdict

from helpers import documents, empty, odd, prose

from thermograph.llm.jobs import frequent_lines_dropped
from thermograph.llm.lines import drop_frequent_lines


def key(line):
    bare = re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line)
    return re.sub("[A-Z]", lambda m: m[0].lower(), bare)


def expected(texts, min_docs=5):
    having = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            having[key(line)].add(i)
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(having[key(x)]) < min_docs or max(having[key(x)]) == i]
        yield i, len(lines), len(lines) - len(kept), "\n".join(kept)


def made_up_texts():
    rng = random.Random(4)
    common = [prose(rng, rng.randrange(7, 14)) for _ in range(30)] + ["É" * 39, "É" * 40, "x" * 39, "X" * 40, " \t " * 30]
    texts = []
    for _ in range(120):
        lines = [rng.choice(common) if rng.random() < 0.3 else prose(rng, rng.randrange(12)) for _ in range(rng.randrange(20))]
        texts.append("\n".join(rng.choice(["", " ", "\r"]) + (x.upper() if rng.random() < 0.3 else x) + rng.choice(["", "\t"]) for x in lines))
    line = common[0]
    return texts + ["\n".join([line] * 5000), f"{line}\n\n{line}\n", None, "", "\n\n", "\n".join([prose(rng, 9)] * 700)]


def test_every_document_matches_a_count_of_lines(spark):
    texts = made_up_texts()
    for busy in (1_000, 3):  # few lines or most of them are looked up
        rows = drop_frequent_lines(documents(spark, texts), busy=busy).collect()
        assert sorted((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in rows) == list(expected(texts))


def test_job_returns_checksums(spark, scratch_dir):
    texts = made_up_texts()
    documents(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    rows = frequent_lines_dropped(spark, scratch_dir).collect()
    assert sorted(map(tuple, rows)) == [(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in expected(texts)]


def test_odd_rows_and_ties(spark):
    assert drop_frequent_lines(odd(spark)).count() == odd(spark).count()
    assert drop_frequent_lines(empty(spark)).count() == 0
    line = "a line that six documents have, two of them without an id"
    rows = [(None, line), (None, f"{line}\nb"), (1, line), (1, line), (2, f"{line}\nc"), (3, line), (3, f"{line}\nd")]
    left = drop_frequent_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    # Repeated rows are one document; of two texts with the last id one keeps the line.
    assert sum(r.n_dropped for r in left) == 6
    assert [r.doc_id for r in left if line in r.text] == [3]
