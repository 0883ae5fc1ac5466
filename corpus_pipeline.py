"""Prepare a training corpus: from raw documents to token ids.

``STAGES`` are applied in order. Each takes what its predecessor kept, written to a new folder
under ``spark.checkpoint.dir`` and read back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpay.llm.contamination import without_contamination
from touchpay.llm.language import UNDETERMINED, fit_languages, has_letter, language_of
from touchpay.llm.mixing import draw_mix, plan_mix
from touchpay.llm.queries import tokenized
from touchpay.llm.simhash import without_near_duplicates
from touchpay.sources.storage import new_folder
from touchpay.sources.tables import read_table


def language_id(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents whose language can be told; those without any letter go.

    If no document names its language, none can be learned, and every text with a letter stays.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(has_letter(docs["text"]))
    return docs.filter(language_of(model, docs["text"], spark)["lang"] != UNDETERMINED)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return without_near_duplicates(docs, words=3, bits=3)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return without_contamination(docs, read_table(spark, root, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents of small sources, up to twice; every document stays."""
    return draw_mix(docs, plan_mix(docs)).select(*[F.col("row")[c].alias(c) for c in docs.columns])


def token_output(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write token ids and return where each document's lie."""
    return tokenized(spark, docs)


STAGES = [
    ("language_id", language_id),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("token_output", token_output),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; the last one's result."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, f"corpus/{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
