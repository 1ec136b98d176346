"""Repeated passages against look-ups of every window."""

import random
from collections import defaultdict

import numpy as np
from helpers import documents, empty, odd, prose, words

from thermograph.llm.repeats import repeated_passages
from thermograph.llm.substrings import SLOTS, pack_gaps, place_in_groups, prefix_groups, remove_repeats, unpack_gaps


def corpus():
    rng = random.Random(5)
    shared, other = prose(rng, 70), prose(rng, 200)
    texts = [prose(rng, rng.randrange(300)) for _ in range(40)]
    texts += [f"{prose(rng, rng.randrange(60))} {shared} {prose(rng, rng.randrange(60))}" for _ in range(20)]
    texts += [f"{other} {other}", other, f"x {other}", "a " * 100, None, "", prose(rng, 20_000) + " " + shared]
    rng.shuffle(texts)
    return texts


def covered(texts, size, counts):
    """For each text, which words lie in a window for which ``counts`` holds."""
    where = defaultdict(set)
    for i, t in enumerate(texts):
        own = words(t)
        for k in range(len(own) - size + 1):
            where[tuple(own[k:k + size])].add(i)
    for i, t in enumerate(texts):
        own = words(t)
        marks = [False] * len(own)
        for k in range(len(own) - size + 1):
            if counts(where[tuple(own[k:k + size])], i):
                marks[k:k + size] = [True] * size
        yield i, own, marks


def test_removal_matches_windows(spark):
    texts = corpus()
    for group in (3_000_000, 500):
        rows = {r.doc_id: r for r in remove_repeats(documents(spark, texts), group_suffixes=group).collect()}
        for i, own, marks in covered(texts, 13, lambda docs, i: min(docs) < i):
            assert (rows[i].n_words, rows[i].n_removed) == (len(own), sum(marks))
            assert rows[i].text == " ".join(w for w, m in zip(own, marks, strict=True) if not m)


def test_texts_that_share_an_id_keep_their_own_words(spark):
    rng = random.Random(1)
    line, texts = prose(rng, 20), []
    while len(texts) < 600:  # so many that some agree in 16 bits of their hashes
        texts.append(f"{prose(rng, rng.randrange(40))} {line} end")
    rows = [(1, line), *((2, t) for t in texts), (2, texts[0])]
    left = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in left) == sorted([line, *(t.replace(line + " ", "").strip() for _, t in rows[1:])])


def test_texts_after_a_frequent_line_stay_apart(spark):
    docs = spark.range(400_000).selectExpr("id as doc_id", "concat('one line that often opens ', id, ' a b c d e f g') as text")
    assert remove_repeats(docs).filter("n_removed > 0").count() == 0


def test_suffixes_with_one_prefix_are_split():
    keys = np.random.default_rng(3).integers(0, 1 << 64, 10_000, np.uint64)
    counts = np.zeros(SLOTS, np.int64)
    counts[7] = len(keys)
    plan = (*prefix_groups(counts, 1000), np.maximum(-(-counts // 1000), 1))
    same = np.full(len(keys), 7)
    assert max(np.unique(place_in_groups(keys, same, same, plan), return_counts=True)[1]) < 1300


def test_shared_passages_match_windows(spark):
    texts = corpus()
    found = defaultdict(set)
    for r in repeated_passages(documents(spark, texts)).collect():
        found[r.doc_id].update(range(r.first_word, r.first_word + r.n_words))
        assert r.shared_with != r.doc_id
    for i, _, marks in covered(texts, 50, lambda docs, i: len(docs) > 1):
        assert found[i] == {k for k, m in enumerate(marks) if m}


def test_frequent_lines_hide_no_longer_passage(spark):
    rng = random.Random(8)
    line = prose(rng, 40)
    texts = [f"{prose(rng, 30)} {line} {prose(rng, 30)}" for _ in range(1500)]
    for _ in range(30):  # two documents each that share words before the line, or after it
        before, after = prose(rng, 15), prose(rng, 12)
        texts += [f"{prose(rng, 20)} {before} {line} {prose(rng, 20)}" for _ in range(2)]
        texts += [f"{prose(rng, 20)} {line} {after} {prose(rng, 20)}" for _ in range(2)]
    rng.shuffle(texts)
    expected = {(i, k) for i, _, marks in covered(texts, 50, lambda docs, i: len(docs) > 1) for k, m in enumerate(marks) if m}
    assert len({i for i, _ in expected}) == 120
    for block in (300_000, 100):
        found = repeated_passages(documents(spark, texts), block_suffixes=block).collect()
        assert {(r.doc_id, k) for r in found for k in range(r.first_word, r.first_word + r.n_words)} == expected


def test_passages_that_miss_a_word_are_not_reported(spark):
    line = prose(random.Random(2), 49)
    docs = spark.range(10_000).selectExpr("id as doc_id", f"concat('a', id, ' {line} b', id) as text")
    assert repeated_passages(docs).count() == 0
    assert repeated_passages(docs, block_suffixes=100).count() == 0


def test_gaps_survive_packing():
    values, runs = np.array([0, 254, 255, 256, 3, 70_000, 0]), np.array([4, 2, 1])
    data, _ = pack_gaps(values, np.cumsum(runs) - runs)
    assert unpack_gaps(data, runs).tolist() == values.tolist()


def test_odd_rows_and_empty_tables(spark):
    assert remove_repeats(odd(spark)).count() == odd(spark).count()
    assert remove_repeats(empty(spark)).count() == 0
    assert repeated_passages(odd(spark)).count() == 0
    assert repeated_passages(empty(spark)).count() == 0
