"""Language identification with multinomial naive Bayes over hashed character trigrams.

Training counts the trigrams of a bounded sample of labelled documents per language and
turns them into one matrix of log probabilities (buckets x languages), small enough to send
to every task. Scoring hashes all trigrams of a batch of texts at once and adds up their
rows of the matrix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BITS = 16
# Characters hashed at once; bounds the memory of one step.
CHUNK = 1 << 18
# Cells of the matrix at most; with more than 512 languages, neighbouring buckets are merged.
CELLS = 1 << 25
# Languages counted or scored at once.
TOGETHER = 64


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has one row per bucket and a last row of zeros for padding; a bucket is a trigram's
    hash without its last ``merged`` bits."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray
    merged: int = 0


def _chunks(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(owners, buckets, starts): hashed trigrams of stretches of text laid end to end, with the
    place of the text that each stretch belongs to and where its trigrams begin. Texts are
    lower-cased and get a space on both ends; only long ones take more than one stretch."""
    parts, owners, size = [], [], 0

    def hashed() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ends = np.cumsum([len(p) // 4 for p in parts])
        code = np.frombuffer(b"".join(parts) + bytes(8), np.uint32)
        h = code[:-2] * np.uint32(0x9E3779B1) + code[1:-1] * np.uint32(0x85EBCA77)
        h += code[2:] * np.uint32(0xC2B2AE3D)
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x27D4EB2F)
        bucket = (h >> np.uint32(32 - BITS)).astype(np.int32)
        bucket[ends - 1] = bucket[ends - 2] = 1 << BITS  # would reach into the next stretch
        return np.array(owners), bucket, np.concatenate([[0], ends[:-1]])

    for i, text in enumerate(texts):
        padded = f" {text.lower()} "
        for at in range(0, max(1, len(padded) - 2), CHUNK):
            parts.append(padded[at : at + CHUNK + 2].encode("utf-32-le", "replace"))
            owners.append(i)
            size += len(parts[-1]) // 4
            if size >= CHUNK:
                yield hashed()
                parts, owners, size = [], [], 0
    if parts:
        yield hashed()


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}

    def counted() -> Iterator[pd.DataFrame]:
        for lang, total in totals.items():
            used = np.flatnonzero(total[:-1])
            yield pd.DataFrame({"lang": lang, "bucket": used.astype(np.int32), "n": total[used]})
        totals.clear()

    for frame in frames:
        for lang, rows in frame.groupby("lang"):
            if len(totals) >= TOGETHER and lang not in totals:
                yield from counted()
            total = totals.setdefault(lang, np.zeros((1 << BITS) + 1, np.int64))
            for _, bucket, _ in _chunks(rows["text"].tolist()):
                total += np.bincount(bucket, minlength=total.size)
    yield from counted()


def fit_languages(
    labelled: DataFrame, key: str = "doc_id", per_language: int = 2000, smoothing: float = 0.5
) -> LanguageModel:
    """Learn from ``labelled`` rows (``text``, ``lang`` and the id column ``key``).

    At most about ``per_language`` documents of each language are used, chosen by a hash of
    their id; their whole texts count. Rows without text or language are ignored.
    """
    rows = labelled.select(key, "text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    counted = rows.groupBy("lang").count()
    sizes = {r["lang"]: r["count"] for r in counted.collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(((1 << BITS) + 1, 0), np.float32), np.zeros(0))
    merged = max(0, BITS - int(math.log2(CELLS / len(languages))))
    draw = F.pmod(F.xxhash64(F.lit("language"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    # one row per language
    drawn = rows.join(F.broadcast(counted), "lang").filter(draw * F.col("count") < per_language)
    counts = (
        drawn.select("text", "lang")
        .mapInPandas(_count, "lang string, bucket int, n long")
        .groupBy("lang", F.shiftright("bucket", merged).alias("bucket"))
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    weights = np.full(((1 << BITS - merged) + 1, len(languages)), smoothing, np.float32)
    weights[counts["bucket"], counts["lang"].map({k: i for i, k in enumerate(languages)})] += counts["n"]
    weights = np.log(weights / weights[:-1].sum(axis=0, dtype=np.float64).astype(np.float32))
    weights[-1] = 0
    total = sum(sizes.values())
    prior = np.log([sizes[k] / total for k in languages])
    return LanguageModel(languages, weights, prior, merged)


def score_languages(model: LanguageModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest language's index and its posterior probability, per text."""
    total = np.tile(model.prior, (len(texts), 1))
    for owners, bucket, starts in _chunks(texts):
        bucket >>= model.merged
        for k in range(0, total.shape[1], TOGETHER):
            part = slice(k, k + TOGETHER)
            np.add.at(total[:, part], owners, np.add.reduceat(model.weights[:, part][bucket], starts, axis=0, dtype=np.float64))
    top = total.max(axis=1, keepdims=True, initial=-np.inf)
    return total.argmax(axis=1), 1 / np.exp(total - top).sum(axis=1)


def has_letter(text: Column) -> Column:
    """Whether a text holds a letter of any alphabet; NULL for a NULL text."""
    return text.rlike(r"\p{L}")


def language_of(model: LanguageModel, text: Column, spark) -> Column:
    """A struct (``lang``, ``score``) for a text column.

    A NULL text or one without any letter is ``und`` with score 0, as is every text when the
    model knows no language. Equal texts get equal answers.
    """
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return nothing
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            best, sure = score_languages(known, batch.fillna("").tolist())
            yield pd.DataFrame({"lang": [known.languages[i] for i in best], "score": sure})

    return F.when(has_letter(text), predict(text)).otherwise(nothing)
