"""Near-duplicate embeddings by counting collisions in sorted projections.

Vectors are projected on many random directions. Each vector is listed only under the few
directions in which it reaches furthest, where lists are short and near vectors stay near. A
pair collides in a direction when both are listed there with values inside a window; pairs with
enough collisions are verified by their exact cosine. How many collisions are enough is
calibrated on random pairs at the threshold, so that nearly all of them pass; this depends on
the angle alone, not on the data.

Equal vectors count as one until the end, so copies never meet pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpay.operators.components import connected_components
from touchpay.sources.storage import cut_lineage

RECALL = 0.999
# Directions at least and at most; more vectors of one label take more, shorter lists.
DIRECTIONS = (512, 8192)
PER_DIRECTION = 16


def directions(count: int, size: int) -> np.ndarray:
    """``count`` random directions for vectors of ``size`` components, always the same."""
    return np.random.default_rng([17, count, size]).standard_normal((size, count)).astype(np.float32)


def furthest(vectors: np.ndarray, axes: np.ndarray, tops: int) -> tuple[np.ndarray, np.ndarray]:
    """(direction, reach) of the ``tops`` directions in which each unit vector, or its
    opposite, reaches furthest. Opposites are numbered from the count of directions."""
    reach = vectors.astype(np.float32) @ axes
    top = np.argpartition(-np.abs(reach), tops - 1, axis=1)[:, :tops]
    value = np.take_along_axis(reach, top, axis=1)
    return np.where(value < 0, top + axes.shape[1], top), np.abs(value)


def calibrate(axes: np.ndarray, cosine: float, recall: float = RECALL) -> tuple[int, float, int]:
    """(tops, window, count): vectors at ``cosine`` share ``count`` or more collisions with
    probability ``recall``; ``tops`` is the smallest tried for which two are enough."""
    rng, size = np.random.default_rng(5), axes.shape[0]
    one = rng.standard_normal((4000, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    side = rng.standard_normal((4000, size))
    side -= (side * one).sum(axis=1, keepdims=True) * one
    side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-12)
    other = cosine * one + np.sqrt(1 - cosine**2) * side
    window = 4 * np.sqrt(2 - 2 * cosine)
    for tops in range(8, axes.shape[1], 4):
        (a, x), (b, y) = furthest(one, axes, tops), furthest(other, axes, tops)
        met = (a[:, :, None] == b[:, None, :]) & (np.abs(x[:, :, None] - y[:, None, :]) <= window)
        count = int(np.quantile(met.sum(axis=(1, 2)), 1 - recall, method="lower"))
        if count >= 2:
            return tops, window, count
    return axes.shape[1], np.inf, 1


def near_vectors(rows: DataFrame, cosine: float = 0.98) -> DataFrame:
    """One row per row of ``rows`` (``vec_id``, ``embedding``, ``label``) with its links.

    Rows link when their labels are equal and the cosine of their vectors is at least
    ``cosine``. ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest ``vec_id`` reachable and ``kept`` marks the row that carries it. Rows without a
    label, and vectors that are NULL, empty, zero or hold a NULL or non-finite component,
    link with nothing.
    """
    v = F.col("embedding")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    usable = F.col("label").isNotNull() & F.coalesce(sound, F.lit(False))
    known = rows.select("vec_id", "label", v.cast("array<double>").alias("embedding")).withColumn(
        "node", F.when(usable, F.xxhash64("label", "embedding"))
    )
    classes = cut_lineage(
        known.filter("node IS NOT NULL")
        .groupBy("node", "label", "embedding")
        .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .withColumn("size", F.size("embedding"))
    )
    shapes = classes.groupBy("size", "label").count().groupBy("size").agg(F.max("count").alias("n")).collect()
    links = None
    for size, n in ((r["size"], r["n"]) for r in shapes):
        found = _links(classes.filter(F.col("size") == size), size, n, cosine)
        links = found if links is None else links.union(found)
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = cut_lineage(links)
    groups = classes.select("node", "first", "copies").join(connected_components(links), "node", "left")
    groups = groups.withColumn("component", F.coalesce("component", "node"))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    both = links.union(links.select("b", "a")).toDF("node", "other")
    copies = classes.select(F.col("node").alias("other"), F.col("copies").alias("n"))
    linked = both.join(copies, "other").groupBy("node").agg(F.sum("n").alias("others"))
    described = groups.join(smallest, "component").join(linked, "node", "left").select(
        "node", "component_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    out = known.select("vec_id", "node").join(described, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return out.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _links(classes: DataFrame, size: int, largest: int, cosine: float) -> DataFrame:
    """(a, b): linked nodes among distinct vectors of one size."""
    least, most = DIRECTIONS
    count = min(most, max(least, 1 << (largest // PER_DIRECTION).bit_length()))
    tops, window, enough = calibrate(directions(count, size), cosine)

    def listed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        axes = directions(count, size)
        for frame in frames:
            for at in range(0, len(frame), 2000):
                part = frame.iloc[at : at + 2000]
                x = _unit(part["embedding"])
                way, reach = furthest(x, axes, tops)
                yield pd.DataFrame({
                    "label": part["label"].repeat(tops), "way": way.ravel(), "node": part["node"].repeat(tops), "reach": reach.ravel(),
                })

    label = classes.schema["label"].dataType.simpleString()
    lists = cut_lineage(classes.select("node", "label", "embedding").mapInPandas(listed, f"label {label}, way int, node long, reach float"))
    left, right = lists.toDF("label", "way", "a", "x"), lists.toDF("label", "way", "b", "y")
    pairs = (
        left.join(right, ["label", "way"])
        .filter((F.col("a") < F.col("b")) & (F.abs(F.col("x") - F.col("y")) <= float(window)))
        .groupBy("a", "b")
        .count()
        .filter(F.col("count") >= enough)
        .select("a", "b")
    )

    @F.pandas_udf("boolean")
    def near(p: pd.Series, q: pd.Series) -> pd.Series:
        return pd.Series((_unit(p) * _unit(q)).sum(axis=1) >= cosine)

    vector = classes.select("node", "embedding")
    return pairs.join(vector.toDF("a", "p"), "a").join(vector.toDF("b", "q"), "b").filter(near("p", "q")).select("a", "b")


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True, initial=1e-300)
    return x / np.linalg.norm(x, axis=1, keepdims=True)
