"""Near duplicates by 64-bit SimHash fingerprints of word shingles.

Two fingerprints that differ in at most ``bits`` places, cut into ``bits // 2 + 1`` segments,
have a segment that differs in at most one place. So each distinct fingerprint is indexed
under every segment with every single place left out, and an equality join on those variants
meets every pair that links. Candidates are then verified by their exact distance.

A variant that very many fingerprints share is not gathered: its members are indexed again
by the places the variant leaves open, until what is left fits a bounded list. Each list
yields a spanning set of links rather than all pairs, which leaves the groups the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchpay.operators.components import connected_components
from touchpay.sources.storage import cut_lineage

SEED = 42
# Fingerprints compared within one list; longer lists are indexed again.
LIST = 4096


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of one text as an unsigned 64-bit number; 0 without words."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    if len(tokens) <= words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, hashes.size, 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > hashes.size, bitorder="little").view("<u8")[0])


def fingerprint_of(text: Column, words: int = 3) -> Column:
    """The SimHash of a text column as a bigint holding the 64 bits.

    A-Z are lower-cased and words are runs without ASCII white space. Repeated shingles
    count each time; a text shorter than ``words`` is one shingle; NULL, empty and blank
    texts have fingerprint 0 and link like any other.
    """

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


def _variants(value: Column, spans: list[tuple[int, int]], outer: Column) -> Column:
    """Keys of one fingerprint: every span (low place, width) with each of its places left
    out, as structs (``key``, ``span``)."""
    keys = []
    for s, (low, width) in enumerate(spans):
        for i in range(width):
            mask = ((1 << width) - 1 - (1 << i)) << low
            mask -= (mask >> 63) << 64  # as a signed 64-bit number
            keys.append(F.struct(F.xxhash64(outer, F.lit(s * 64 + i), value.bitwiseAND(F.lit(mask).cast("long"))).alias("key"), F.lit(s).alias("span")))
    return F.array(*keys)


def spanning_links(members: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links of distance ``bits`` or less that join what all such links among ``members`` join."""
    left, links = members, []
    while left.size > 1:
        queue, left = [left[0]], left[1:]
        while queue and left.size:
            one = queue.pop()
            near = np.bitwise_count(left ^ one) <= bits
            if near.any():
                links += [(one, other) for other in left[near]]
                queue.extend(left[near])
                left = left[~near]
    return links


def fingerprint_links(prints: DataFrame, bits: int = 3, longest: int = LIST) -> DataFrame:
    """(a, b): links between the distinct fingerprints in column ``fp`` that give the same
    groups as linking all pairs that differ in at most ``bits`` places."""

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            links = [x for m in frame["members"] for x in spanning_links(np.array(m, np.int64).view(np.uint64), bits)]
            yield pd.DataFrame(np.array(links, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    def search(rows: DataFrame, spans: list[tuple[int, int]]) -> list[DataFrame]:
        """rows: fp, outer (the key they already share). Returns lists of members."""
        keyed = rows.select("fp", F.explode(_variants(F.col("fp"), spans, F.col("outer"))).alias("v"))
        met = keyed.select("fp", "v.key", "v.span").withColumn(
            "n", F.count(F.lit(1)).over(Window.partitionBy("key"))
        )
        met = cut_lineage(met.filter("n > 1"))
        lists = [
            met.filter(F.col("n") <= longest).groupBy("key").agg(F.sort_array(F.collect_set("fp")).alias("members")).select("members")
        ]
        crowded = met.filter(F.col("n") > longest)
        if crowded.isEmpty():
            return lists
        for s in range(len(spans)):
            # what this span's variants leave open: the other spans, cut finer
            finer = [
                (low + p * (width // 2), width // 2 if p == 0 else width - width // 2)
                for o, (low, width) in enumerate(spans) if o != s for p in (0, 1)
            ]
            rest = crowded.filter(F.col("span") == s).select("fp", F.col("key").alias("outer"))
            if sum(w for _, w in finer) <= 8:
                # too few open places to crowd: at most 2^8 values for each one left out
                lists.append(rest.groupBy("outer").agg(F.sort_array(F.collect_set("fp")).alias("members")).select("members"))
            elif not rest.isEmpty():
                lists += search(rest, finer)
        return lists

    pieces = bits // 2 + 1
    cuts = [64 * i // pieces for i in range(pieces + 1)]
    spans = [(low, high - low) for low, high in zip(cuts, cuts[1:], strict=False)]
    lists = search(prints.select("fp", F.lit(0).cast("long").alias("outer")), spans)
    every = lists[0]
    for more in lists[1:]:
        every = every.union(more)
    return every.filter(F.size("members") > 1).distinct().mapInPandas(verify, "a long, b long").distinct()


def _rooted(prints: DataFrame, bits: int) -> DataFrame:
    """``prints`` (one row per ``fp``) with the ``root`` that all of a group share."""
    groups = connected_components(fingerprint_links(prints, bits))
    return prints.join(groups.toDF("fp", "root"), "fp", "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )


def near_duplicates(docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` reachable through links of at most ``bits``
    differing places. Rows without an id get a fingerprint and a group all the same, and
    never name one.
    """
    rows = cut_lineage(docs.select("doc_id", fingerprint_of(F.col("text"), words).alias("fp")))
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("first"))
    named = _rooted(prints, bits)
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group; all columns are kept.

    The one with the smallest id stays, one without an id only if no other has any; of texts
    that share the id, the one with the smallest hash.
    """
    digest = F.xxhash64("doc_id", "text")
    rows = cut_lineage(docs.select("doc_id", digest.alias("digest"), fingerprint_of(F.col("text"), words).alias("fp")))
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    named = _rooted(rows.groupBy("fp").agg(F.min(rank).alias("first")), bits)
    first = named.groupBy("root").agg(F.min("first").alias("first")).select(
        F.col("first.doc_id").alias("first_id"), F.col("first.digest").alias("first_digest")
    )
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (digest == F.col("first_digest"))
    return docs.join(first, same, "left_semi").dropDuplicates(["doc_id", "text"])
