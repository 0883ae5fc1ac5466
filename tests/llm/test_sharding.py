"""Shards against a running sum over all rows in Python."""

from __future__ import annotations

import random
import zlib

import pytest

from touchpay.llm.sharding import assign_shards, write_shards

SCHEMA = "doc_id bigint, text string, shard_hint string, size string"


def rows_of(n=400):
    rng = random.Random(5)
    sizes = [rng.choice([0, 3, 40, 700]) for _ in range(n)]
    return [(i * 7, "é" * k, None, "clash") for i, k in enumerate(sizes)]


def expected(rows, shards):
    """{doc_id: (size, shard, slot)} for rows with distinct ids."""
    sizes = [len((r[1] or "").encode()) + 16 for r in sorted(rows)]
    before, slots, out = 0, {}, {}
    for row, size in zip(sorted(rows), sizes, strict=True):
        shard = min(shards - 1, int((before + size / 2) / sum(sizes) * shards))
        slots[shard] = slots.get(shard, -1) + 1
        out[row[0]] = (size, shard, slots[shard])
        before += size
    return out


def test_matches_running_sum(spark):
    rows = rows_of()
    got = assign_shards(spark.createDataFrame(rows, SCHEMA).repartition(7), shards=9).collect()
    assert {r.doc_id: (r["size"], r.shard, r.slot) for r in got} == expected(rows, 9)
    texts = {r[0]: r[1] for r in rows}
    assert all(r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in got)
    held = [sum(r["size"] for r in got if r.shard == s) for s in range(9)]
    assert max(held) - min(held) <= 2 * max(r["size"] for r in got)


def test_odd_rows(spark):
    rows = [(None, None), (None, "a"), (None, "a"), (1, ""), (1, ""), (2, "x" * 100_000), (3, "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = assign_shards(docs, shards=4).collect()
    assert sorted(r["size"] for r in got) == [16, 16, 16, 17, 17, 17, 100_016]
    for s in {r.shard for r in got}:
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))
    assert [r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot))] == [None, None, None, 1, 1, 2, 3]
    assert assign_shards(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        assign_shards(docs, shards=0)


def test_written_shards_hold_every_row(spark, tmp_path):
    rows = rows_of(150)
    write_shards(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "out"), shards=5)
    back = spark.read.parquet(str(tmp_path / "out"))
    want = expected(rows, 5)
    assert {r.doc_id: r.shard for r in back.collect()} == {k: v[1] for k, v in want.items()}
    assert sorted(tuple(r)[:3] for r in back.select("doc_id", "text", "size").collect()) == sorted((r[0], r[1], r[3]) for r in rows)
    write_shards(spark.createDataFrame([], SCHEMA), str(tmp_path / "empty"), shards=5)
