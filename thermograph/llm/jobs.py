"""Corpus jobs ``(spark, tables_dir) -> DataFrame`` over the tables in one folder:
``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic) and ``embeddings`` (vec_id, embedding).

Each reads whole tables and returns a row per document or per match, with
checksums of texts in place of the texts. Ids may be missing or repeated; every
input row keeps a row of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm.alignment import align_tokenizers
from thermograph.llm.bpe import decoder, encoder, read_spec, vocabulary_path
from thermograph.llm.infilling import fill_in_middle, restore
from thermograph.llm.lines import drop_frequent_lines
from thermograph.llm.mixing import mix_sources
from thermograph.llm.near_duplicates import near_duplicate_groups
from thermograph.llm.quality import judge, measure
from thermograph.llm.repeats import repeated_passages
from thermograph.llm.secrets import secret_spans, span_text
from thermograph.llm.substrings import remove_repeats
from thermograph.llm.token_counts import count_tokens
from thermograph.llm.toxicity import fit_toxicity
from thermograph.llm.vector_index import nearest_neighbours
from thermograph.sources.tables import read_table


def _fold():
    """0, 1 or 2 from an id's text; 1 is held out from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that has not seen the labels of
    held-out documents (a third, by id)."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"), usable=_fold() != 1)
    return (docs.select("doc_id", F.coalesce(_fold() == 1, F.lit(False)).alias("held_out"),
                        model.scorer(docs)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is
    the one that stays."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents")).drop("text_hash")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with checksums of its token ids and of the
    text that they decode to."""
    docs, spec = read_table(spark, tables_dir, "documents"), read_spec()
    ids = docs.select("doc_id", encoder(docs, spec)("text").alias("ids"))
    return ids.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(decoder(docs, spec)("ids").cast("binary"), 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document, and its source's target."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of credentials in every document. ``base_sha256`` covers
    the known formats only, ``spans`` has random strings too."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(span_text(F.filter("found", lambda s: s["kind"] < 3)).cast("binary"), 256).alias("base_sha256"),
        span_text(F.col("found")).alias("spans"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, the fixed base rule, and the verdict of
    the rules that labelled documents calibrate for each language."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = measure(docs).drop("text").withColumn("base_failed", base_failed).checkpoint()
    judged = judge(measured, read_table(spark, tables_dir, "labels"), "lang", within=~F.col("base_failed"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & F.col("passes")).alias("kept"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context
    of 2,048 tokens."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"), read_spec())
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document an earlier document has in a run of 13
    words, with a checksum of the words that stay."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with another."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by id."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with checksums of the
    rearranged text and of the text restored from it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    made = fill_in_middle(docs, F.col("doc_id").cast("string")).select("doc_id", "infilling.*")
    checksum = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", checksum(F.col("output")).alias("output_sha256"),
                       checksum(restore(F.col("output"), F.col("form"))).alias("restored_sha256"))


def frequent_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of every document go because many documents have them, with a
    checksum of the text that stays."""
    left = drop_frequent_lines(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary relate in every
    document, with a checksum of the groups between common token ends."""
    with open(vocabulary_path("piece_bpe_32k.model"), "rb") as model:
        aligned = align_tokenizers(read_table(spark, tables_dir, "documents"), read_spec("byte_bpe_50k.json"),
                                   model.read(), digest=True)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          F.col("groups").alias("groups_sha256"), "n_group_links")
