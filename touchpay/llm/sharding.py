"""Contiguous shards of nearly equal size, for training jobs that read one shard per worker.

Documents stand in one global order (by id, rows that share an id by a hash of their text). Each
is reduced to its size first, so texts are read once and never move. Tasks hold ranges of that order
and add up sizes within their range; the totals per range, one row each, then tell how many
bytes lie before it. With that global sum a document knows its shard: the one whose equal share
of all bytes holds the document's middle. A cut is therefore off by half a document at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchpay.sources.storage import cut_lineage

# Bytes that a stored document takes besides its text.
OVERHEAD = 16


def stored_size(text: Column, overhead: int = OVERHEAD) -> Column:
    """Bytes of a text in UTF-8 (NULL: none) plus ``overhead``."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + overhead


def _tie(text: Column) -> Column:
    return F.xxhash64(text)


def _running_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each row's range, and the bytes and rows before it in that range."""
    part, size, rows = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        upto = pc.add(pc.cumulative_sum(batch["size"]), size)
        extra = [pa.array([part] * n, pa.int32()), pc.subtract(upto, batch["size"]), pa.array(range(rows, rows + n), pa.int64())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *extra], [*batch.schema.names, "part", "before", "nth"])
        size, rows = upto[-1].as_py(), rows + n


def assign_shards(docs: DataFrame, shards: int = 40, overhead: int = OVERHEAD) -> DataFrame:
    """(doc_id, size, text_crc32, tie, shard, slot): a row for each row of ``docs`` (``doc_id``,
    ``text``).

    Shards run from 0 in the order of ids and hold nearly the same number of bytes; ``slot`` is
    a document's place in its shard, from 0 without gaps. ``tie`` orders rows that share an id.
    NULL and empty texts have only the overhead, rows without an id come first, and repeated
    rows all count. A document larger than a shard's share leaves shards beside it empty.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    text = F.coalesce("text", F.lit(""))
    sizes = cut_lineage(
        docs.select("doc_id", stored_size(F.col("text"), overhead).alias("size"), F.crc32(text).alias("text_crc32"), _tie(text).alias("tie"))
    )
    kind = f"{sizes.schema['doc_id'].dataType.simpleString()}"
    ordered = sizes.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    counted = cut_lineage(
        ordered.mapInArrow(_running_totals, f"doc_id {kind}, size long, text_crc32 long, tie long, part int, before long, nth long")
    )
    # one row per range of the order
    totals = counted.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ahead = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_ahead"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_ahead"),
        F.sum("bytes").over(everything).alias("total"),
    )
    middle = F.col("bytes_ahead") + F.col("before") + F.col("size") / 2
    placed = counted.join(F.broadcast(ahead), "part").select(
        "doc_id", "size", "text_crc32", "tie",
        F.least(F.floor(middle / F.col("total") * shards), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_ahead") + F.col("nth")).alias("place"),
    )
    starts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", "tie", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = 40, overhead: int = OVERHEAD) -> None:
    """Write ``docs``, all columns, to the new folder ``path`` with one subfolder ``shard=N`` each.

    The shards are those of ``assign_shards``; their first documents alone say where every
    document goes. Rows that repeat both id and text stay in one shard. Files of a shard
    follow each other in the order of ids.
    """
    if "shard" in docs.columns:
        raise ValueError("the documents have a column named shard already")
    key = F.struct(F.col("doc_id").alias("id"), F.col("tie").alias("tie"))
    firsts = assign_shards(docs, shards, overhead).groupBy("shard").agg(F.min(key).alias("k")).orderBy("shard").collect()
    tie = _tie(F.coalesce(docs["text"], F.lit("")))
    kind = docs.schema["doc_id"].dataType
    own = F.struct(docs["doc_id"].alias("id"), tie.alias("tie"))
    shard = F.lit(firsts[0]["shard"] if firsts else 0)
    for row in firsts[1:]:
        start = F.struct(F.lit(row["k"]["id"]).cast(kind).alias("id"), F.lit(row["k"]["tie"]).alias("tie"))
        shard = F.when(own >= start, F.lit(row["shard"])).otherwise(shard)
    placed = docs.withColumn("shard", shard)
    placed.repartitionByRange("shard", "doc_id", tie).sortWithinPartitions("shard", "doc_id", tie).write.partitionBy("shard").parquet(path)
