"""Groups of near copies against a comparison of all pairs."""

import random

from helpers import documents, empty, odd, prose, words

from thermograph.llm.components import components
from thermograph.llm.near_duplicates import keep_one_of_each, near_duplicate_groups


def shingles(text):
    own = [w.lower() for w in words(text)]
    return {tuple(own[i:i + 5]) for i in range(len(own) - 4)} or ({tuple(own)} if own else set())


def groups(texts):
    """Smallest reachable place of each text."""
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if root[i] != root[j] and a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def edited(rng, text, share):
    return " ".join(f"e{rng.randrange(10 ** 6)}" if rng.random() < share else w for w in text.split())


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    base = prose(rng, 120)
    texts = [edited(rng, base, rng.choice([0, 0.01, 0.02, 0.04, 0.06])) for _ in range(70)]
    common = prose(rng, 40)
    texts += [f"{common} {prose(rng, 60)}" for _ in range(30)] + [base.upper(), "one two", "One  two", "", None, prose(rng, 3000)]
    rng.shuffle(texts)
    rows = near_duplicate_groups(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert [r.component_id for r in sorted(rows)] == groups(texts)
    assert all(r.n_shingles == len(shingles(texts[r.doc_id])) and r.kept == (r.doc_id == r.component_id) for r in rows)


def test_odd_rows_and_empty_tables(spark):
    rows = near_duplicate_groups(odd(spark)).collect()
    assert len(rows) == odd(spark).count()
    assert all(r.component_id == r.doc_id for r in rows)
    assert near_duplicate_groups(empty(spark)).count() == 0


def test_one_of_each_stays(spark):
    left = keep_one_of_each(odd(spark))
    assert left.columns == odd(spark).columns
    assert sorted(map(str, (r[:2] for r in left.collect()))) == sorted(map(str, {r[:2] for r in odd(spark).collect()}))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(5, 3), (7, 7)], "a long, b long")
    assert dict(map(tuple, components(links).collect())) == {**{i: 10 for i in range(10, 61)}, 5: 3, 3: 3}


def test_one_of_each_group_stays_without_ids(spark):
    rng = random.Random(12)
    texts = [prose(rng, 80) for _ in range(3)]
    rows = [(i, text + end) for i, text in zip((None, 7, None), texts, strict=True) for end in ("", " x", " y")]
    rows.append((9, texts[2]))
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, texts.index(next(t for t in texts if r.text.startswith(t)))) for r in kept) == [(0, 0), (7, 1), (9, 2)]
