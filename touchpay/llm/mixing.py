"""Temperature mixing of document sources.

A source's weight is its share of all words raised to an exponent: 1 keeps the natural
shares, 0 makes all sources equal. The exponent is found by narrowing an interval until the
mix meets a target entropy or a limit on how often the smallest source repeats. Weights then
become quotas of words, drawn as a permutation of blocks of documents: whole passes over a
source, then the blocks of one more pass until the quota is spent.

Documents, sources and blocks are ordered by hashes, so no source is ever gathered or sorted
as a whole, and a rerun draws the same documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchpay.sources.storage import cut_lineage

# Words in a block; one block is the most that is sorted document by document.
BLOCK = 1_000_000
# Exponents tried in one pass over the sources.
TRIES = 33
# Sources whose plan (some 100 bytes each) may be sent to every task.
SENT = 50_000


@dataclass(frozen=True)
class Mix:
    """``plan`` has a row per source; ``exponent`` and ``budget`` (words) made it."""

    plan: DataFrame
    exponent: float
    budget: float


def _source() -> Column:
    return F.coalesce(F.col("source"), F.lit("")).alias("mix_source")


def _words() -> Column:
    return F.greatest(F.lit(1), F.regexp_count("text", F.lit(r"\S+"))).cast("long").alias("mix_words")


def _order() -> Column:
    return F.xxhash64(F.lit("document"), "doc_id").alias("mix_order")


def _block_order(block_of) -> Column:
    return F.xxhash64(F.lit("block"), "mix_source", block_of)


def find_exponent(
    sources: DataFrame, budget: float | None, entropy: float | None, max_passes: float
) -> tuple[float, float]:
    """(exponent, budget in words) for ``sources`` (``words`` each).

    The exponent is the smallest in [0, 1] at which the entropy of the weights (in nats) is at
    most ``entropy``, if given, and no source is passed over more than ``max_passes`` times;
    1 if none is. Without ``budget`` the mix is as large as it takes to use every document.
    """
    low, high = 0.0, 1.0
    while high - low > 1e-6:
        at = [low + (high - low) * k / (TRIES - 1) for k in range(TRIES)]
        w = F.col("words").cast("double")
        sums = sources.agg(
            *[F.sum(F.pow(w, F.lit(a))).alias(f"z{k}") for k, a in enumerate(at)],
            *[F.sum(F.pow(w, F.lit(a)) * F.log(w)).alias(f"l{k}") for k, a in enumerate(at)],
            F.min(w).alias("least"),
            F.max(w).alias("most"),
        ).first()
        if sums["least"] is None:
            return 1.0, 0.0

        def meets(k: int, at=at, sums=sums) -> bool:
            z, a = sums[f"z{k}"], at[k]
            size = budget or z * sums["most"] ** (1 - a)
            chaos = math.log(z) - a * sums[f"l{k}"] / z
            passes = size * sums["least"] ** (a - 1) / z
            return passes <= max_passes * (1 + 1e-9) and (entropy is None or chaos <= entropy)

        first = next((k for k in range(TRIES) if meets(k)), TRIES - 1)
        if first == 0:
            high = at[0]
            break
        low, high = at[first - 1], at[first]
    total = sources.agg(F.sum(F.pow(F.col("words").cast("double"), F.lit(high))), F.max("words")).first()
    return high, budget or total[0] * float(total[1]) ** (1 - high)


def plan_mix(
    docs: DataFrame, budget: float | None = None, entropy: float | None = None, max_passes: float = 2.0
) -> Mix:
    """Weights and quotas for the sources of ``docs`` (``doc_id``, ``text``, ``source``).

    Documents without a source form one of their own, together with those whose source is
    empty; a document counts as one word at least.
    """
    rows = cut_lineage(docs.select(_source(), _words(), _order()))
    sources = cut_lineage(rows.groupBy("mix_source").agg(F.sum("mix_words").alias("words")))
    exponent, size = find_exponent(sources, budget, entropy, max_passes)
    share = F.pow(F.col("words").cast("double"), F.lit(exponent))
    total = sources.agg(F.sum(share)).first()[0] or 1.0
    quota = F.col("weight") * size
    plan = (
        sources.withColumn("weight", share / total)
        .withColumn("passes", quota / F.col("words"))
        .withColumn("whole", F.floor(F.col("passes") + 1e-9))
        .withColumn("rest", F.greatest(F.lit(0.0), quota - F.col("whole") * F.col("words")))
        .withColumn("blocks", F.ceil(F.col("words") / BLOCK))
    )
    small = sources.count() <= SENT
    sent = F.broadcast(plan) if small else plan
    placed = rows.join(sent.select("mix_source", "blocks", "rest"), "mix_source").withColumn(
        "block", F.pmod("mix_order", "blocks")
    )
    ahead = Window.partitionBy("mix_source").orderBy("turn", "block").rowsBetween(Window.unboundedPreceding, -1)
    edge = (
        placed.groupBy("mix_source", "block", "rest")
        .agg(F.sum("mix_words").alias("n"))
        .withColumn("turn", _block_order("block"))
        .withColumn("before", F.coalesce(F.sum("n").over(ahead), F.lit(0)))
        .filter("before <= rest AND rest < before + n")
        .select("mix_source", "block", F.col("turn").alias("cut_turn"), (F.col("rest") - F.col("before")).alias("left"))
    )
    inside = Window.partitionBy("mix_source").orderBy("mix_order").rangeBetween(Window.unboundedPreceding, 0)
    last = (
        placed.join(F.broadcast(edge) if small else edge, ["mix_source", "block"])
        .withColumn("spent", F.sum("mix_words").over(inside))
        .filter("spent <= left")
        .groupBy("mix_source")
        .agg(F.max("mix_order").alias("cut_order"))
    )
    plan = plan.join(edge.drop("left").withColumnRenamed("block", "cut_block"), "mix_source", "left").join(last, "mix_source", "left")
    return Mix(cut_lineage(plan), exponent, size)


def draw_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """The documents as often as the mix takes them: the columns of ``docs`` in a struct ``row``
    and, in a struct ``mix``, the source, words, pass (from 0) and ``turn``.

    Sorting by ``mix.turn`` (0 to 1) gives a training order in which every stretch holds the
    sources at about their weights, each pass a new permutation of the source's blocks.
    """
    small = mix.plan.count() <= SENT
    own = docs.columns
    named = docs.select(F.struct(*[docs[c] for c in own]).alias("row"), _source(), _words(), _order())
    found = named.join(F.broadcast(mix.plan) if small else mix.plan, "mix_source")
    block = F.pmod("mix_order", "blocks")
    turn = _block_order(block)
    more = (turn < F.col("cut_turn")) | (
        (turn == F.col("cut_turn")) & (block == F.col("cut_block")) & (F.col("mix_order") <= F.col("cut_order"))
    )
    copies = (F.col("whole") + F.coalesce(more, F.lit(False)).cast("int")).cast("int")
    # the last, partial pass runs through its blocks in the order that the quota was cut in
    place = F.when(F.col("pass") == F.col("whole"), turn).otherwise(F.xxhash64(turn, "pass"))
    part = place.cast("double") / 2.0**64 + 0.5
    drawn = found.withColumn("copies", copies).filter("copies > 0").withColumn(
        "pass", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    return drawn.select(
        "row",
        F.struct(
            F.col("mix_source").alias("source"),
            F.col("mix_words").alias("words"),
            F.col("pass"),
            F.least(F.lit(1.0), (F.col("pass") + part) / F.col("passes")).alias("turn"),
        ).alias("mix"),
    )
