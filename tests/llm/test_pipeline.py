"""All stages over made-up and odd documents."""

import random

import corpus_pipeline
from helpers import odd, prose


def test_stages_take_effect(spark, scratch_dir):
    rng = random.Random(11)
    texts = [prose(rng, 60) for _ in range(200)]
    texts[1] = texts[0] + " more"
    texts[2] += " password = madeup12345"  # made up
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)], odd(spark).schema).union(odd(spark))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(50)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        path = f"{scratch_dir}/{name}"
        stage(spark, docs, scratch_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        seen[name] = docs
    assert all(d.columns == odd(spark).columns for n, d in seen.items() if n != "encoding")
    assert seen["toxicity"].count() == 200 + odd(spark).count()
    assert not seen["near_duplicates"].filter("doc_id = 1 and text like 'w%'").count()
    assert seen["secrets"].filter("text like '%[SECRET]'").count() == 1
    assert seen["encoding"].count() == seen["mixing"].count() > 200
    assert seen["encoding"].filter("n_tokens > 0").count() == seen["mixing"].count()
