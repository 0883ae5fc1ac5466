"""Jobs over the text tables under one folder, each ``job(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpay.llm.chat import format_conversations, parse_conversations, unescape
from touchpay.llm.contamination import contaminated_documents
from touchpay.llm.digests import digests_in_order
from touchpay.llm.language import fit_languages, language_of
from touchpay.llm.licenses import scan_licenses
from touchpay.llm.mixing import draw_mix, plan_mix
from touchpay.llm.ngrams import fit_ngrams, score_of
from touchpay.llm.repair import repair_conversations
from touchpay.llm.sharding import assign_shards
from touchpay.llm.simhash import near_duplicates
from touchpay.llm.tokens import read_token_shards, write_token_shards
from touchpay.llm.toxicity import draw_labels, fit_toxicity, toxicity_of
from touchpay.llm.vectors import near_vectors
from touchpay.sources.storage import cut_lineage, new_folder
from touchpay.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"


def fold(folds: int) -> Column:
    """The fold a document belongs to, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three folds of four."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    model = fit_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(model, F.col("text"), spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four folds of five."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    labels = read_table(spark, root, "labels").filter(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # only the drawn documents' texts are fetched, once
    model = fit_toxicity(cut_lineage(docs.select("doc_id", "text").join(F.broadcast(draw_labels(labels)), "doc_id")))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity_of(model, F.col("text"), spark).alias("found"))
    return found.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.spans"
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, root, "documents"), words=3, bits=3)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it."""
    return contaminated_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def tokenized(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of ``docs`` to a new shared folder and read back each document's
    place, length and checksum. ``tokenizer`` is a tokenizers file, by default the byte-level
    one in the folder that TOKENIZER_DIR names."""
    path = new_folder(spark, "token-shards")
    write_token_shards(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), path)
    return read_token_shards(spark, path)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, written to shards and read back."""
    return tokenized(spark, read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """A training mix that repeats small sources up to twice: one row per drawn document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return draw_mix(docs, plan_mix(docs)).select("row.doc_id", "mix.*")


def conversation_texts(turns: DataFrame) -> DataFrame:
    """Format conversations and describe each from its output: turns and their digest, what
    the loss mask covers and its digest, and the formatted length."""
    read = parse_conversations(format_conversations(turns))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescape(p["text"]))
    return read.select("conv_id", "formatted", F.size("turns").cast("long").alias("n_turns"), F.array_join(said, "").alias("said"), F.array_join(learned, "").alias("learned")).select(
        "conv_id",
        "n_turns",
        F.sha2("said", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Words and licence notices of every document."""
    return scan_licenses(read_table(spark, root, "documents"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """The log probability of every document, learned from six folds of seven."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    model = fit_ngrams(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), score_of(model, F.col("text"), spark).alias("found"))
    return found.select(
        "doc_id", "held_out", "found.n_tokens", "found.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "found.base_score", "found.score"
    )


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_vectors(read_table(spark, root, "embeddings"), cosine=0.98)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document: 40 contiguous ones of nearly equal size."""
    placed = assign_shards(read_table(spark, root, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each of ``conversations``, with a digest of the repaired turns.

    Conversations without any turn have no faults and cost nothing."""
    plans, repaired = repair_conversations(turns)
    said = repaired.withColumn("line", F.concat("role", F.lit(":"), "text"))
    digests = digests_in_order(said, "conv_id", ["place"], "line", "\n").withColumnRenamed("sha256", "repaired_sha256")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = plans.select("conv_id", *counts, F.array_join("edits.edit", "").alias("audit"))
    joined = conversations.select("conv_id").distinct().join(found, "conv_id", "left").join(digests, "conv_id", "left")
    return joined.fillna(0, counts).fillna("", ["audit"]).withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
