"""A two-word language model in Elias-Fano coded tries, for corpora of any size.

Words are 63-bit hashes. The model is cut into shards by the first word of a pair; each shard
is a trie of two levels in files of a shared folder:

* the first level holds the sorted words, with their exact counts and the weight that is left
  for successors they were never seen with;
* the second level holds the successors of each word, placed relative to it, so that the high
  bits are monotone pointers from a word to its successors and a lookup is a successor search
  inside its range. Each has an eight-bit code of its discounted probability.

Every pair is listed, also one seen once. The weight left over goes to the one-word
probabilities. Tasks map the files into memory and look up all words of a batch at once.
"""

from __future__ import annotations

import io
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchpay.llm import eliasfano
from touchpay.sources.storage import new_folder

DISCOUNT = 0.75
# Characters of text to a shard, about; it has at most half as many pairs, mostly far fewer.
SHARD = 32_000_000
# Words looked up together.
AT_ONCE = 500_000
# Steps of a probability code: a code of k stands for 10 ** (-k / STEPS).
STEPS = 28
ARRAYS = ("upper", "zeros", "lower", "shape")


def _digest(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, 11) >> 1


# Stands after the last word of a text, and before the first.
END = _digest(b"")


def hashed_words(text: str | None) -> np.ndarray:
    """Hashes of a text's words (runs without ASCII white space, A-Z lower-cased) and the end."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    found = np.empty(len(words) + 1, np.uint64)
    found[:-1] = np.fromiter(map(xxhash.xxh64_intdigest, words, [11] * len(words)), np.uint64, len(words)) >> np.uint64(1)
    found[-1] = END
    return found


def _laid_out(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(words, words before them, starts of texts) for stretches of texts."""
    held, size = [], 0
    for i, text in enumerate(texts):
        held.append(hashed_words(text))
        size += len(held[-1])
        if size >= AT_ONCE or i == len(texts) - 1:
            words = np.concatenate(held)
            # each text ends with the end mark, so the word before a first word is one too
            yield words, np.concatenate([[np.uint64(END)], words[:-1]]), np.cumsum([0] + [len(x) for x in held[:-1]])
            held, size = [], 0


def _count_pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for words, before, _ in _laid_out(frame["text"].tolist()):
            short = words >> np.uint64(31)
            _, at, n = np.unique((before * np.uint64(0x9E3779B97F4A7C15)) ^ (short * np.uint64(0xC2B2AE3D27D4EB4F)), return_index=True, return_counts=True)
            yield pd.DataFrame({"context": before[at].astype(np.int64), "word": short[at].astype(np.int64), "n": n})


@dataclass(frozen=True)
class NgramModel:
    """``folders`` by shard; a word's shard is its hash without the last ``shift`` bits."""

    folders: dict[int, str]
    shift: int
    tokens: int
    words: int


def _write_shard(path: str, shard: int, shift: int, rows: pd.DataFrame) -> dict:
    """Write one shard to a new folder. ``rows``: context, word, n; sorted, each pair once."""
    context, n = rows["context"].to_numpy(), rows["n"].to_numpy()
    first = np.flatnonzero(np.diff(context, prepend=-1))
    count = np.add.reduceat(n, first)
    node = np.repeat(np.arange(len(first)), np.diff(first, append=len(context)))
    share = (n - DISCOUNT) / count[node]
    rest = DISCOUNT * np.diff(first, append=len(context)) / count
    place = (node.astype(np.uint64) << np.uint64(32)) | rows["word"].to_numpy().astype(np.uint64)
    arrays = {
        "count": count,
        "rest": _code(rest),
        "share": _code(share),
        **{f"word-{k}": v for k, v in eliasfano.encode(context[first] - (shard << shift), 1 << shift).items()},
        **{f"next-{k}": v for k, v in eliasfano.encode(place, len(first) << 32).items()},
    }
    folder = f"{path}/shard-{shard}-{uuid.uuid4().hex}"
    store, inner = fs.FileSystem.from_uri(folder)
    store.create_dir(inner, recursive=True)
    for name, array in arrays.items():
        data = io.BytesIO()
        np.save(data, array)
        with store.open_output_stream(f"{inner}/{name}.npy") as out:
            out.write(data.getbuffer())
    return {"shard": shard, "folder": folder, "tokens": int(count.sum()), "words": len(first)}


def _code(p: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-np.log10(p) * STEPS), 0, 255).astype(np.uint8)


def fit_ngrams(texts: DataFrame) -> NgramModel:
    """Count all words and pairs of the column ``text`` and write the tries to a new shared
    folder. A NULL or empty text is an end mark alone."""
    spark = texts.sparkSession
    path = new_folder(spark, "ngrams")
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = (size // SHARD).bit_length()
    shift = 63 - bits
    pairs = texts.select("text").mapInPandas(_count_pairs, "context long, word long, n long")

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            for shard, rows in frame.groupby("shard"):
                if held and held[0]["shard"].iat[0] != shard:
                    yield pd.DataFrame([_write_shard(path, int(held[0]["shard"].iat[0]), shift, pd.concat(held))])
                    held = []
                held.append(rows)
        if held:
            yield pd.DataFrame([_write_shard(path, int(held[0]["shard"].iat[0]), shift, pd.concat(held))])

    shards = (
        pairs.withColumn("shard", F.shiftright("context", shift).cast("int"))
        .repartition(1 << bits, "shard")
        .groupBy("shard", "context", "word")
        .agg(F.sum("n").alias("n"))
        .sortWithinPartitions("shard", "context", "word")
        .mapInPandas(build, "shard int, folder string, tokens long, words long")
        .collect()
    )
    return NgramModel({r["shard"]: r["folder"] for r in shards}, shift, sum(r["tokens"] for r in shards), sum(r["words"] for r in shards))


def _mapped(folder: str) -> dict[str, np.ndarray]:
    """A shard's arrays, mapped from disk; from a remote store, through a temporary copy."""
    store, inner = fs.FileSystem.from_uri(folder)
    if not isinstance(store, fs.LocalFileSystem):
        copy = tempfile.mkdtemp(prefix="ngrams-")
        fs.copy_files(inner, copy, source_filesystem=store)
        inner = copy
    names = ["count", "rest", "share", *(f"{level}-{k}" for level in ("word", "next") for k in ARRAYS)]
    return {k: np.load(f"{inner}/{k}.npy", mmap_mode="r") for k in names}


class Tries:
    """The mapped shards of a model."""

    def __init__(self, model: NgramModel):
        self.model = model
        self.shards = {}
        for shard, folder in model.folders.items():
            arrays = _mapped(folder)
            level = {w: {k: arrays[f"{w}-{k}"] for k in ARRAYS} for w in ("word", "next")}
            self.shards[shard] = (arrays, level["word"], level["next"])

    def score(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per word: its count, its add-one log10 probability, and the model's after the word before."""
        model = self.model
        shard = (words >> np.uint64(model.shift)).astype(np.int64)
        node, count, rest = np.full(len(words), -1), np.zeros(len(words), np.int64), np.ones(len(words))
        for s, (arrays, level, _) in self.shards.items():
            at = np.flatnonzero(shard == s)
            found = eliasfano.find(level, words[at] - np.uint64(s << model.shift))
            at, found = at[found >= 0], found[found >= 0]
            node[at], count[at] = found, arrays["count"][found]
            rest[at] = 10.0 ** (-arrays["rest"][found].astype(float) / STEPS)
        single = (count + 1) / (model.tokens + model.words + 1)
        # the context of a word is the word before it; before the first one is an end mark
        end = np.flatnonzero(words == np.uint64(END))[0]
        source = np.concatenate([[end], np.arange(len(words) - 1)])
        context, share = node[source], np.zeros(len(words))
        for s, (arrays, _, level) in self.shards.items():
            at = np.flatnonzero((shard[source] == s) & (context >= 0))
            found = eliasfano.find(level, (context[at].astype(np.uint64) << np.uint64(32)) | (words[at] >> np.uint64(31)))
            at, found = at[found >= 0], found[found >= 0]
            share[at] = 10.0 ** (-arrays["share"][found].astype(float) / STEPS)
        return count, np.log10(single), np.log10(np.minimum(1.0, share + rest[source] * single))


def score_of(model: NgramModel, text: Column, spark) -> Column:
    """A struct for a text column: ``n_tokens`` (words and the end), ``n_known`` (those that
    the model has met), ``base_score`` and ``score``, the text's log10 probability by
    add-one word counts and by the model. NULL and empty texts are an end mark alone."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("struct<n_tokens: long, n_known: long, base_score: double, score: double>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tries = Tries(shared.value)
        for batch in batches:
            parts = []
            for words, _, starts in _laid_out(batch.tolist()):
                count, base, score = tries.score(words)
                add = np.add.reduceat
                parts.append(pd.DataFrame({
                    "n_tokens": np.diff(starts, append=len(words)), "n_known": add((count > 0).astype(np.int64), starts),
                    "base_score": add(base, starts), "score": add(score, starts),
                }))
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"n_tokens": [], "n_known": [], "base_score": [], "score": []})

    return scored(text)
