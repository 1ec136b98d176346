"""Turn the ``documents`` table into a training corpus, stage by stage.

A stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written and read
again as the next stage's docs. All but the last return the columns of ``documents``.
Repeated rows, missing ids and null texts pass through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm.bpe import encoder, read_spec
from thermograph.llm.mixing import mix_sources, mixed_texts
from thermograph.llm.near_duplicates import keep_one_of_each
from thermograph.llm.secrets import redact, secret_spans
from thermograph.llm.toxicity import fit_toxicity
from thermograph.session import new_work_dir
from thermograph.sources.tables import read_table

TOXIC_FROM = 0.7


def _with_text(docs: DataFrame, text) -> DataFrame:
    """Replace the text, and the character count where there is one."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that a model of the labelled ones scores as toxic."""
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.filter(model.scorer(docs)("text") < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials; the rest of the text stays as it is."""
    found = docs.withColumn("_secrets", secret_spans(F.col("text")))
    return _with_text(found, redact(F.col("text"), F.col("_secrets"))).drop("_secrets")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target shares; a document can come twice, or in part."""
    mixed = mixed_texts(mix_sources(docs))
    return _with_text(mixed, F.col("text"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, packed as unsigned 32-bit integers, and their number."""
    ids = docs.withColumn("token_ids", encoder(docs, read_spec())("text"))
    return ids.withColumn("n_tokens", (F.length("token_ids") / 4).cast("long")).drop("text", "n_chars")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result stays in the shared checkpoint folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
