"""Benchmark decontamination: find documents that contain test items.

The questions and answers of test items are cut into entries of at most 64 words and indexed for BM25, each entry's weights
divided by its own score, so a passage that holds the whole entry scores 1 or more. Every
document is cut into overlapping passages of 128 words, each queried against the index.
Blocks of entries keep the largest weight of every term (block-max WAND): a passage whose
summed bounds stay below the threshold everywhere is done, and only blocks that may reach it
are scored. Retrieved items are verified by the share of their five-word shingles that the
document holds, over the whole item and over its question and its answer. A part of fewer
words counts as one shingle of its own length. Other words may stand between a question and
its answer, so no shingle spans the two.

Items are indexed in blocks of bounded size; a larger benchmark takes more passes, not a
larger index.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
ENTRY = 64
# Entries in a block at least, and blocks at most.
BLOCK, BLOCKS = 8, 256
# Passages times terms looked up at once; bounds the memory for very long texts.
AT_ONCE = 1 << 23
SHINGLE = 5
# Words of a question or an answer that is looked for on its own.
TELLING = 8
# Items indexed, and sent to every task, at once; an item's text counts up to TEXT bytes each.
ITEMS = 20_000
TEXT = 64 << 20
K1, B = 1.2, 0.75

FOUND = "array<struct<item_id: long, score: double, overlap: double>>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters and digits; other alphabets count as letters."""
    return WORD.findall((text or "").lower().encode("utf-8", "replace"))


def shingles(words: list[bytes], size: int) -> set[bytes]:
    """All runs of ``size`` consecutive words."""
    return {b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)}


def part_shingles(words: list[bytes]) -> tuple[int, set[bytes]]:
    """(size, shingles) of a part of an item: five words each, or all of a shorter part's."""
    size = max(1, min(SHINGLE, len(words)))
    return size, shingles(words, size)


class ItemIndex:
    """BM25 inverted index with the largest weight of each term per block of entries.

    ``items`` holds (item_id, question, answer); ``joined`` tells that the two are halves of
    one text, whose shingles then span them. Items without words are never found.
    """

    def __init__(self, items: list[tuple[int, str, str]], joined: bool = False):
        self.items = []
        entries: list[tuple[int, Counter]] = []
        for item_id, question, answer in items:
            q, a = words_of(question), words_of(answer)
            if not q + a:
                continue
            # a question and its answer may stand far apart, so each is looked for on its own; one too
            # short to tell documents apart is only verified
            looked_for = [q + a] if joined else [p for p in (q, a) if len(p) >= TELLING] or [max(q, a, key=len)]
            for words in looked_for:
                for at in range(0, len(words), ENTRY):
                    entries.append((len(self.items), Counter(words[at : at + ENTRY])))
            parts = [part_shingles(q), part_shingles(a)]
            self.items.append((item_id, [part_shingles(q + a)] if joined else parts, parts))
        self.item_of = np.array([i for i, _ in entries], np.int64)
        spread = Counter(w for _, c in entries for w in c)
        mean = sum(c.total() for _, c in entries) / max(1, len(entries))
        self.terms = {w: k for k, w in enumerate(spread)}
        postings: list[list[tuple[int, float]]] = [[] for _ in spread]
        for e, (_, counts) in enumerate(entries):
            norm = K1 * (1 - B + B * counts.total() / mean)
            weight = {
                w: np.log1p((len(entries) - spread[w] + 0.5) / (spread[w] + 0.5)) * n * (K1 + 1) / (n + norm)
                for w, n in counts.items()
            }
            whole = sum(weight.values())
            for w, x in weight.items():
                postings[self.terms[w]].append((e, x / whole))
        self.entries = [np.array([e for e, _ in p], np.int64) for p in postings]
        self.weights = [np.array([x for _, x in p]) for p in postings]
        self.block = max(BLOCK, -(-len(entries) // BLOCKS))
        self.bounds = np.zeros((len(spread), len(entries) // self.block + 1), np.float32)
        for t, (e, x) in enumerate(zip(self.entries, self.weights, strict=True)):
            np.maximum.at(self.bounds[t], e // self.block, x)

    def retrieve(self, ids: np.ndarray, threshold: float) -> Iterator[tuple[int, float]]:
        """Entries, with their scores, that reach ``threshold`` in some passage of a text.

        ``ids`` are the text's terms in order, -1 for words that no item has.
        """
        wide = max(1, AT_ONCE // len(self.terms))
        for low in range(0, max(1, len(ids) - ENTRY), wide * ENTRY):
            part = ids[low : low + (wide + 1) * ENTRY]
            at = np.flatnonzero(part >= 0)
            held = np.zeros((max(2, -(-len(part) // ENTRY)), len(self.terms)), bool)
            held[at // ENTRY, part[at]] = True
            # a passage is two stretches; each of its terms counts once
            pairs = np.flatnonzero(held[:-1] | held[1:])
            if not pairs.size:
                continue
            passage, term = np.divmod(pairs, len(self.terms))
            first = np.flatnonzero(np.diff(passage, prepend=-1))
            bound = np.add.reduceat(self.bounds[term], first, axis=0)
            for k in np.flatnonzero(bound.max(axis=1) >= threshold - 1e-3):
                terms = term[first[k] : first[k + 1] if k + 1 < len(first) else None]
                entry = np.concatenate([self.entries[t] for t in terms])
                keep = bound[k][entry // self.block] >= threshold - 1e-3
                weight = np.concatenate([self.weights[t] for t in terms])
                score = np.bincount(entry[keep], weight[keep])
                yield from ((int(e), float(score[e])) for e in np.flatnonzero(score >= threshold))

    def search(self, text: str | None, threshold: float, overlap: float, part: float) -> list[dict]:
        """Verified items in one document, each with its best passage's score."""
        words = words_of(text)
        if not words or not self.items:
            return []
        find = self.terms.get
        ids = np.fromiter(map(find, words, repeat(-1)), np.int64, len(words))
        best: dict[int, float] = defaultdict(float)
        for entry, score in self.retrieve(ids, threshold):
            item = int(self.item_of[entry])
            best[item] = max(best[item], score)
        if not best:
            return []
        have: dict[int, set[bytes]] = {}

        def share(parts: list[tuple[int, set[bytes]]]) -> float:
            for size, _ in parts:
                if size not in have:
                    have[size] = shingles(words, size)
            total = sum(len(p) for _, p in parts)
            return sum(len(p & have[size]) for size, p in parts) / total if total else 1.0

        found = []
        for item, score in sorted(best.items()):
            item_id, whole, parts = self.items[item]
            held = share(whole)
            if held >= overlap and min(share([p]) for p in parts) >= part:
                found.append({"item_id": item_id, "score": score, "overlap": held})
        return found


def _halves(text: str) -> tuple[str, str]:
    words = text.split()
    return " ".join(words[: -(-len(words) // 2)]), " ".join(words[-(-len(words) // 2) :])


def item_indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """An index for each bounded block of ``items``: ``item_id`` and either ``question``
    and ``answer`` or one ``text``, whose halves then stand for the two."""
    split = {"question", "answer"} <= set(items.columns)
    rows = items.select("item_id", *(["question", "answer"] if split else ["text"]))
    size = rows.agg(F.count(F.lit(1)), F.sum(F.length(F.concat_ws(" ", *rows.columns[1:])))).first()
    blocks = max(1, -(-size[0] // ITEMS), -(-(size[1] or 0) // TEXT))
    for block in range(blocks):
        part = rows.filter(F.pmod(F.xxhash64(*rows.columns), F.lit(blocks)) == block).collect()
        texts = [(r[0], r[1] or "", r[2] or "") if split else (r[0], *_halves(r[1] or "")) for r in part]
        yield ItemIndex(texts, joined=not split)


def contamination_of(
    items: DataFrame, text: Column, threshold: float = 0.75, overlap: float = 0.8, part: float = 0.5
) -> Column:
    """The test items that each text contains, as an array (``item_id``, ``score``, ``overlap``).

    ``threshold`` is the least BM25 score of a passage relative to the item's own,
    ``overlap`` the least share of the item's shingles, ``part`` that of its question's and
    its answer's. Repeated items are found each. NULL and empty texts contain none.
    """
    sc = items.sparkSession.sparkContext
    found = [_search(sc.broadcast(x), text, threshold, overlap, part) for x in item_indexes(items)]
    return F.concat(*found) if len(found) > 1 else found[0]


def _search(index, text: Column, threshold: float, overlap: float, part: float) -> Column:
    @F.pandas_udf(FOUND)
    def look(texts: pd.Series) -> pd.Series:
        return pd.Series([index.value.search(t, threshold, overlap, part) for t in texts])

    return look(text)


def contaminated_documents(docs: DataFrame, items: DataFrame, **limits: float) -> DataFrame:
    """(doc_id, item_id, score, overlap): a row for each test item in each document."""
    found = docs.select("doc_id", F.explode(contamination_of(items, F.col("text"), **limits)).alias("hit"))
    return found.select("doc_id", "hit.*")


def without_contamination(docs: DataFrame, items: DataFrame, **limits: float) -> DataFrame:
    """``docs`` without the documents that contain a test item; all columns are kept."""
    return docs.filter(F.size(contamination_of(items, docs["text"], **limits)) == 0)
