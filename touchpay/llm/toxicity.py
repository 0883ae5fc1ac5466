"""Toxic spans from a linear-chain conditional random field over words.

Labels are given per document, so word labels are derived first: features of words (the
whole word and its first four to six characters) that appear in toxic documents far more
often than chance allows form a lexicon, and in toxic documents the words that carry one
are labelled toxic. A prefix that owes its place to a single word is left out. The random field has two states per word, weights the lexicon's evidence
and learns how toxic words follow each other. Scoring runs the forward-backward algorithm
over whole texts; words with a marginal of one half or more form the offending spans, and
the largest marginal is the document's score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
# Least log-likelihood ratio of a lexicon entry: one by chance in some billions of features.
LEAST_G = 40.0
# Distinct words whose evidence a task remembers.
MEMO = 300_000


@dataclass(frozen=True)
class ToxicityModel:
    """``evidence``: log odds by feature; ``weights``: bias and weight of the evidence;
    ``steps[i, j]``: log potential of state j after state i (1 is toxic)."""

    evidence: dict[str, float]
    weights: np.ndarray
    steps: np.ndarray


def word_features(word: str) -> list[str]:
    """The word itself (marked by a space) and its prefixes."""
    return [word + " ", *(word[:n] for n in range(4, min(6, len(word)) + 1))]


class _Evidence(dict):
    """Largest lexicon entry among a word's features, remembered by word; 0 if none."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        if len(self) > MEMO:
            self.clear()
        found = self[word] = max((self.lexicon.get(f, 0.0) for f in word_features(word)), default=0.0)
        return found


def _pass(step: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Normalised row vectors v[t] = v[t-1] @ step[t] from v[-1] = first, for a long run of
    2 x 2 matrices: cut into equal rows that advance together, then joined."""
    n = len(step)
    wide = max(1, math.isqrt(n))
    rows = -(-n // wide)
    padded = np.concatenate([step, np.broadcast_to(np.eye(2), (rows * wide - n, 2, 2))])
    # m[i][j][t]: that element of every row's t-th matrix
    m = np.ascontiguousarray(padded.reshape(rows, wide, 4).transpose(2, 1, 0)).reshape(2, 2, wide, rows)
    whole = np.stack([np.ones(rows), np.zeros(rows), np.zeros(rows), np.ones(rows)]).reshape(2, 2, rows)
    for t in range(wide):
        whole = whole[:, :1] * m[0, :, t] + whole[:, 1:] * m[1, :, t]
        whole /= whole[0, 0] + whole[0, 1] + whole[1, 0] + whole[1, 1]
    now = np.empty((2, rows))
    for r in range(rows):
        now[:, r] = first
        first = first @ whole[:, :, r]
        first = first / first.sum()
    out = np.empty((wide, 2, rows))
    for t in range(wide):
        now = now[0] * m[0, :, t] + now[1] * m[1, :, t]
        now /= now[0] + now[1]
        out[t] = now
    return out.transpose(2, 0, 1).reshape(-1, 2)[:n]


def marginals(evidence: np.ndarray, begins: np.ndarray, weights: np.ndarray, steps: np.ndarray):
    """Forward-backward over several texts laid end to end.

    ``begins`` marks each text's first word. Returns the probability of the toxic state per
    word, and that of each pair of states (row: the word before) per word, zero at a
    text's first word.
    """
    local = np.stack([np.ones_like(evidence), np.exp(np.clip(weights[0] + weights[1] * evidence, -30, 30))], axis=1)
    move = np.where(begins[:, None, None], 1.0, np.exp(steps))
    step = move * local[:, None, :]
    ahead = _pass(step, np.full(2, 0.5))
    turned = np.concatenate([step[1:], np.ones((1, 2, 2))])[::-1].transpose(0, 2, 1)
    after = _pass(turned, np.full(2, 0.5))[::-1]
    both = ahead * after
    both /= both.sum(axis=1, keepdims=True)
    before = np.concatenate([np.full((1, 2), 0.5), ahead[:-1]])
    pairs = before[:, :, None] * step * after[:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    pairs[begins] = 0
    return both[:, 1], pairs


def _train(evidence: np.ndarray, begins: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient ascent on the likelihood of labelled words, with a light penalty."""
    wanted = np.zeros((2, 2))
    inner = ~begins[1:]
    np.add.at(wanted, (truth[:-1][inner], truth[1:][inner]), 1)
    theta, mean, spread = np.zeros(6), np.zeros(6), np.zeros(6)
    theta[0] = -4.0
    scale = max(1, truth.sum())
    for k in range(1, 81):
        p, pairs = marginals(evidence, begins, theta[:2], theta[2:].reshape(2, 2))
        miss = truth - p
        slope = np.concatenate([[miss.sum(), miss @ evidence], (wanted - pairs.sum(axis=0)).ravel()]) / scale - 1e-3 * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta += 0.2 * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
    return theta[:2], theta[2:].reshape(2, 2)


def _feature_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        counts: tuple[Counter, Counter] = Counter(), Counter()
        for text, toxic in zip(frame["text"], frame["toxic"], strict=True):
            counts[toxic].update({f for w in set(WORD.findall(text.lower())) for f in word_features(w)})
        seen = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"feature": seen, "clean": [counts[0][f] for f in seen], "toxic": [counts[1][f] for f in seen]})


def draw_labels(labels: DataFrame, key: str = "doc_id", per_label: int = 4000) -> DataFrame:
    """At most about ``per_label`` rows of each label of ``labels`` (``key``, ``toxic``), chosen by a
    hash of the id; few enough to send to every task that reads the texts."""
    known = labels.select(key, F.col("toxic").cast("int").alias("toxic")).filter("toxic IN (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64(F.lit("labels"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return known.filter(draw * F.when(F.col("toxic") == 1, sizes.get(1, 0)).otherwise(sizes.get(0, 0)) < per_label)


def fit_toxicity(labelled: DataFrame, key: str = "doc_id", per_label: int = 4000, sequences: int = 200) -> ToxicityModel | None:
    """Learn from ``labelled`` rows (``text``, ``toxic`` 0 or 1, and the id column ``key``).

    The lexicon comes from at most about ``per_label`` documents of each label and the random
    field from about ``sequences`` of each, chosen by a hash of the id; their whole texts
    count. Rows without text or label are ignored. None if either label is missing.
    """
    rows = labelled.select(key, "text", F.col("toxic").cast("int").alias("toxic")).filter("text IS NOT NULL AND toxic IN (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    draw = F.pmod(F.xxhash64(F.lit("toxicity"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    size = F.when(F.col("toxic") == 1, sizes[1]).otherwise(sizes[0])
    words_of = F.split(F.lower("text"), r"\s+")
    pairs = F.zip_with(words_of, F.slice(words_of, F.lit(2), F.size(words_of)), lambda a, b: F.xxhash64(a, b))
    sample = (
        rows.filter(draw * size < per_label)
        # one of each group of near copies: else every word of a much copied text seems telling
        .withColumn("like", F.array_min(pairs))
        .groupBy("toxic", "like")
        .agg(F.min("text").alias("text"))
        .select("text", "toxic")
    )
    have = {r["toxic"]: float(r["count"]) for r in sample.groupBy("toxic").count().collect()}
    share = have[1] / (have[0] + have[1])
    t, c = F.col("toxic"), F.col("clean")

    def part(x: Column, expected: float) -> Column:
        return F.when(x > 0, x * F.log(x / ((t + c) * expected))).otherwise(0.0)

    entries = (
        sample.mapInPandas(_feature_counts, "feature string, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter(t > (t + c) * share)
        .filter(2 * (part(t, share) + part(c, 1 - share)) >= LEAST_G)
        .select("feature", "toxic", F.log((t + 0.5) / (c + 0.5) * (have[0] / have[1])).alias("odds"))
        .filter("odds >= 3")
        .collect()
    )
    alone: dict[str, int] = {}
    for r in entries:
        if r["feature"].endswith(" "):
            for prefix in word_features(r["feature"][:-1])[1:]:
                alone[prefix] = max(alone.get(prefix, 0), r["toxic"])
    lexicon = {r["feature"]: r["odds"] for r in entries if alone.get(r["feature"], 0) < 0.8 * r["toxic"]}

    def words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _Evidence(lexicon)
        for frame in frames:
            found = [[known[w] for w in WORD.findall(x.lower())] for x in frame["text"]]
            yield pd.DataFrame({"toxic": frame["toxic"], "evidence": found})

    train = (
        rows.filter(draw * size < sequences)
        .select("text", "toxic")
        .mapInPandas(words, "toxic int, evidence array<float>")
        .filter(F.size("evidence") > 0)
        .toPandas()
    )
    if train.empty:
        return ToxicityModel(lexicon, np.array([-9.0, 0.0]), np.zeros((2, 2)))
    evidence = np.concatenate(train["evidence"].to_list()).astype(float)
    lengths = train["evidence"].map(len).to_numpy()
    begins = np.zeros(len(evidence), bool)
    begins[np.cumsum(lengths) - lengths] = True
    truth = ((evidence > 0) & (np.repeat(train["toxic"].to_numpy(), lengths) == 1)).astype(int)
    return ToxicityModel(lexicon, *_train(evidence, begins, truth))


def toxicity_of(model: ToxicityModel | None, text: Column, spark) -> Column:
    """A struct for a text column: ``score`` (0 to 1) and ``spans``, the offending stretches
    as character offsets (``start``, ``end``).

    NULL, empty and wordless texts, and all texts without a model, score 0 with no spans.
    """
    kind = "struct<score: double, spans: array<struct<start: int, end: int>>>"
    if model is None:
        return F.from_json(F.lit('{"score": 0.0, "spans": []}'), kind)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(kind)
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        field = shared.value
        known = _Evidence(field.evidence)
        for batch in batches:
            scores, spans = np.zeros(len(batch)), [[] for _ in range(len(batch))]
            texts, pending, held = batch.fillna("").tolist(), [], 0
            for i, text in enumerate(texts):
                values = np.fromiter(map(known.__getitem__, WORD.findall(text.lower())), np.float64)
                if values.size:
                    pending.append((i, values))
                    held += values.size
                if pending and (held >= 1 << 18 or i == len(texts) - 1):
                    _tag(field, pending, texts, scores, spans)
                    pending, held = [], 0
            if pending:
                _tag(field, pending, texts, scores, spans)
            yield pd.DataFrame({"score": scores, "spans": spans})

    return tag(text)


def _tag(field: ToxicityModel, pending: list, texts: list[str], scores: np.ndarray, spans: list) -> None:
    """Fill in scores and spans of the pending texts."""
    starts = np.cumsum([0] + [v.size for _, v in pending])
    begins = np.zeros(starts[-1], bool)
    begins[starts[:-1]] = True
    p, _ = marginals(np.concatenate([v for _, v in pending]), begins, field.weights, field.steps)
    for (i, _), top, low, high in zip(pending, np.maximum.reduceat(p, starts[:-1]), starts, starts[1:], strict=False):
        scores[i] = min(1.0, top)
        if top >= 0.5:
            before = False
            for word, hit in zip(WORD.finditer(texts[i]), p[low:high] >= 0.5, strict=False):
                if hit and before:
                    spans[i][-1]["end"] = word.end()
                elif hit:
                    spans[i].append({"start": word.start(), "end": word.end()})
                before = hit
