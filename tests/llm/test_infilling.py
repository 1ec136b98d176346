"""Fill-in-the-middle texts against a walk over lines, and restored exactly."""

import hashlib
import random
import re

import pytest
from helpers import ODD_ROWS, empty, odd, prose
from pyspark.sql import functions as F

from thermograph.llm.infilling import fill_in_middle, restore
from thermograph.llm.jobs import infilling_texts


def expected(doc_id, text, seed=7):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    low, high = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts():
    rng = random.Random(2)
    texts = ["\n".join(prose(rng, rng.randrange(6)) for _ in range(rng.randrange(12))) for _ in range(200)]
    return texts + ["\n", "\n\n\n", "no line end", "ends\n", "<P", "a<\n<S\n>P>\nM>", "has <M> in it\n", "é\n漢字 😀\n\r\n",
                    "line\n" * 200_000, "", None]


def test_jobs_columns_match_a_walk_over_lines(spark, scratch_dir):
    texts = made_up_texts()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    checksum = lambda t: hashlib.sha256(t.encode()).hexdigest()
    rows = {r.doc_id: r for r in infilling_texts(spark, scratch_dir).collect()}
    for i, text in enumerate(texts):
        *plain, output = expected(i, text)
        assert tuple(rows[i]) == (i, *plain, checksum(output), checksum(text or ""))


def test_odd_rows_shares_and_markers(spark):
    made = fill_in_middle(odd(spark), F.col("doc_id").cast("string"))
    found = sorted((r.doc_id or -1, r.text or "", tuple(r.infilling)) for r in made.collect())
    assert found == sorted((i or -1, t or "", expected(i, t)) for i, t in ODD_ROWS)
    assert made.columns == [*odd(spark).columns, "infilling"]
    assert fill_in_middle(empty(spark), F.lit("k")).count() == 0
    none = fill_in_middle(odd(spark), F.lit("k"), percent=0)
    assert {r.form for r in none.select("infilling.form").collect()} == {"plain"}
    marks = ("<|pre|>", "<|suf|>", "<|mid|>")
    own = fill_in_middle(odd(spark), F.lit("k"), markers=marks, unit=r"\S+\s*|\s+").select("text", "infilling.*")
    assert own.filter(restore(F.col("output"), F.col("form"), marks) != F.coalesce("text", F.lit(""))).count() == 0
    with pytest.raises(ValueError):
        fill_in_middle(odd(spark), F.lit("k"), markers=("<a<", "<b>", "<c>"))
