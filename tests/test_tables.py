"""Keyed merges, identity stitching and plan shape."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from touchpay.operators import attribution as A
from touchpay.operators.identity import stitched_accounts
from touchpay.operators.merge import merge_into, read_current
from touchpay.plans import attribution as PA
from touchpay.plans import merges as PM
from touchpay.plans.quality import session_log_orphans
from touchpay.sources.tables import colocated, read_table


def test_merge_newest_wins_and_repeat_is_noop(spark, tmp_path):
    path = str(tmp_path / "t")
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    a = spark.createDataFrame([(1, "old", t0), (2, "keep", t0), (None, "nullkey", t0)], "id bigint, v string, at timestamp_ntz")
    b = spark.createDataFrame([(1, "new", t1), (3, "ins", t1), (2, "older", dt.datetime(2024, 1, 1)), (None, "nullkey2", t1)], "id bigint, v string, at timestamp_ntz")
    merge_into(spark, path, a, ["id"], "at")
    merge_into(spark, path, b, ["id"], "at")
    got = sorted((r.id if r.id is not None else -1, r.v) for r in read_current(spark, path).collect())
    assert got == [(-1, "nullkey2"), (1, "new"), (2, "keep"), (3, "ins")]
    versions = sorted(p.name for p in (tmp_path / "t").iterdir())
    merge_into(spark, path, b, ["id"], "at")
    assert sorted(p.name for p in (tmp_path / "t").iterdir()) == versions


def test_merge_leaves_untouched_buckets_alone(spark, tmp_path):
    path, kind = str(tmp_path / "t"), "id bigint, v string, at timestamp_ntz"
    first, later = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    merge_into(spark, path, spark.createDataFrame([(i, "old", first) for i in range(200)], kind), ["id"], "at", buckets=8)
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "t").rglob("*.parquet")}
    merge_into(spark, path, spark.createDataFrame([(5, "new", later), (6, "older", dt.datetime(2024, 1, 1))], kind), ["id"], "at")
    written = [p for p in (tmp_path / "t").rglob("*.parquet") if p not in before]
    assert len({p.parent.name for p in written}) == 1 and sum(p.parent.parent.parent.name == "v=1" for p in written) == len(written)
    assert {p: p.stat().st_mtime_ns for p in before} == before
    assert {r.id: r.v for r in read_current(spark, path).collect()} == {i: "new" if i == 5 else "old" for i in range(200)}
    assert merge_into(spark, str(tmp_path / "none"), spark.createDataFrame([], kind), ["id"], "at").count() == 0


def test_interaction_log_latest(spark, sf001, tmp_path):
    got = PM.interaction_log_latest(spark, sf001, target=str(tmp_path / "logs"))
    logs = read_table(spark, sf001, "interaction_logs")
    assert got.count() == logs.select("id").distinct().count()
    newest = logs.groupBy("id").agg(F.max("synced_at").alias("synced_at"))
    assert got.join(newest, ["id", "synced_at"], "left_anti").count() == 0


def test_daily_merge_keeps_latest_run_and_is_idempotent(spark, sf001, tmp_path):
    target = str(tmp_path / "orders")
    got = PM.attributed_orders_merge(spark, sf001, target=target)
    key = list(PM.EXTRACT_KEY)
    assert got.count() == got.select(*key).distinct().count()
    last = PA.attribution_extract(spark, sf001)
    from_last = got.filter(F.col("last_run_as_of") == F.lit("2025-12-01 00:00:00").cast("timestamp_ntz"))
    assert from_last.count() == last.count()
    again = PM.attributed_orders_merge(spark, sf001, target=target)
    assert again.exceptAll(got).count() == 0 and got.exceptAll(again).count() == 0


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, g in pairs:
        ru, rg = find(("u", u)), find(("g", g))
        if ru != rg:
            parent[ru] = rg
    comps = {}
    for u, g in pairs:
        comps.setdefault(find(("u", u)), set()).update({("u", u), ("g", g)})
    out = {}
    for nodes in comps.values():
        users = sorted(n[1] for n in nodes if n[0] == "u")
        guests = [n for n in nodes if n[0] == "g"]
        for u in users:
            out[u] = (users[0], len(users), len(guests))
    return out


def test_stitching_matches_union_find(spark, sf001):
    sessions = read_table(spark, sf001, "session_starts")
    # a made-up chain that needs several rounds: users 1-2-3-4-5 linked pairwise by guests
    chain = spark.createDataFrame(
        [(i, 900 + i, i, dt.datetime(2025, 1, 1), None) for i in range(1, 6)]
        + [(i + 1, 900 + i, i + 10, dt.datetime(2025, 1, 1), None) for i in range(1, 5)],
        "user_id bigint, guest_id bigint, root_session_id bigint, created_at_pt timestamp_ntz, ad_attribution_id string",
    ).select(*sessions.columns)
    data = sessions.unionByName(chain)
    got = {r.user_id: (r.component_id, r.users, r.guests) for r in stitched_accounts(data).collect()}
    pairs = {(r.user_id, r.guest_id) for r in data.filter("user_id is not null and guest_id is not null").collect()}
    assert got == union_find(pairs)
    assert got[5] == (1, 5, 5)


def test_extract_plan_has_no_python_or_cartesian(spark, sf001):
    from touchpay.operators import attribution as A
    from touchpay.sources.tables import attribution_tables

    extract = A.attribution_extract(attribution_tables(spark, sf001), "2025-12-01 00:00:00")
    plan = extract._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_scans_are_pruned_and_filtered(spark, sf001):
    from touchpay.operators import attribution as A
    from touchpay.sources.tables import attribution_tables

    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    t = attribution_tables(spark, sf001)
    plan = A.cohort_payments(t.payments, t.guest_payments, "2025-12-01")._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "payments.parquet" in line and "FileScan" in line][0]
    pushed = scan[scan.index("PushedFilters"):]
    assert "GreaterThanOrEqual(payment_created_at_pt" in pushed and "LessThan(payment_created_at_pt" in pushed
    assert "EqualTo(platform,storefront)" in pushed
    assert "payment_amount" not in scan and "loaded_at" not in scan


def test_no_detail_window_is_partitioned_by_user_alone(spark, sf001):
    """A window partitioned by user_id alone may only scan the per-bucket summary (ordered
    by bucket); windows over session or payment rows must include the bucket."""
    import re

    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        from touchpay.operators import attribution as A
        from touchpay.sources.tables import attribution_tables

        extract = A.attribution_extract(attribution_tables(spark, sf001), "2025-12-01 00:00:00")
        plan = extract._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    windows = [line for line in plan.split("\n") if re.search(r"\bWindow \[", line)]
    assert windows
    for line in windows:
        m = re.search(r"\], \[([^\[\]]*)\], \[([^\[\]]*)\]\s*$", line)
        assert m, line
        partition = [c.split("#")[0].strip() for c in m.group(1).split(",")]
        order = m.group(2)
        if partition in (["user_id"], ["__k"]):
            assert order.strip().startswith("__bucket"), line


def test_shared_folder_fallback_only_in_local_mode():
    """Stand-in session objects: without a configured folder, local mode registers a
    folder of its own once; a cluster session is refused."""
    import pytest

    from touchpay.sources.storage import shared_dir

    class Context:
        def __init__(self, master):
            self.master, self.folder = master, None

        def getCheckpointDir(self):
            return self.folder

        def setCheckpointDir(self, path):
            self.folder = path + "/ctx"

    class Conf:
        def get(self, key, default=None):
            return default

    class Session:
        def __init__(self, master):
            self.sparkContext, self.conf = Context(master), Conf()

    local = Session("local[2]")
    assert shared_dir(local) == shared_dir(local) == local.sparkContext.folder
    with pytest.raises(ValueError):
        shared_dir(Session("yarn"))


def test_stitching_follows_long_chains(spark):
    # made up: a chain 1, 200, 199, ..., 2 in which neighbours share one browser
    chain = [1, *range(200, 1, -1)]
    rows = [(u, 1000 + i + d) for i, u in enumerate(chain) for d in (0, 1)]
    sessions = spark.createDataFrame(rows, "user_id bigint, guest_id bigint")
    got = stitched_accounts(sessions).collect()
    assert {(r.component_id, r.users, r.guests) for r in got} == {(1, 200, 201)}


def test_components_without_the_small_finish(spark):
    from touchpay.operators.components import connected_components

    links = [(i, i + 1) for i in range(60) if i != 30] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 300), (None, 5)]
    got = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint"), small=0).collect())
    want = {i: 0 if i <= 30 else 31 for i in range(61)} | {i: 100 for i in range(100, 140)} | {300: 300}
    assert got == want


def test_hot_key_spreads_over_tasks(spark):
    from touchpay.operators.ordered import previous_in_order

    rows = spark.range(3000).selectExpr("id % 1 + 7 AS u", "id", "timestamp_ntz'2025-01-01 00:00:00' + make_dt_interval(0, id) AS t")
    found = previous_in_order(rows.repartition(8, "u"), "u", ["t", "id"], "id", "before")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(u#\w+, __bucket#\w+, \d+\), REPARTITION_BY_COL", plan)


def test_colocated_tables_join_without_a_shuffle(spark, sf0001):
    names = ("payments", "guest_payments")
    plain = {name: read_table(spark, sf0001, name) for name in names}
    stored = colocated(spark, plain, "user_id", 4)

    def joined(t):
        return A.eligible_payments(t["payments"]).join(A.repeat_buyers(t["guest_payments"]), "user_id")

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [joined(t)._jdf.queryExecution().executedPlan().toString() for t in (plain, stored)]
        assert "Exchange" in plans[0] and "Exchange" not in plans[1]
        assert sorted(map(str, joined(stored).collect())) == sorted(map(str, joined(plain).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_orphaned_ids_are_shared_out_over_tasks(spark, tmp_path):
    # ids from 0 have a session, ids from 1000 a log; the copies and the missing id are rows too
    kinds = {"session_starts": ("root_session_id", range(0, 3000)), "interaction_logs": ("id", range(1000, 4000))}
    for table, (name, ids) in kinds.items():
        rows = [(i,) for i in [*ids, *ids[:10], None]]
        spark.createDataFrame(rows, f"{name} bigint").write.parquet(str(tmp_path / f"{table}.parquet"))
    found = session_log_orphans(spark, str(tmp_path)).withColumn("task", F.spark_partition_id()).collect()
    wanted = [("session_without_log", i) for i in [*range(1000), None]] + [("log_without_session", i) for i in [*range(3000, 4000), None]]
    assert sorted(((r.kind, r.id) for r in found), key=str) == sorted(wanted, key=str)
    assert len({r.task for r in found}) == int(spark.conf.get("spark.sql.shuffle.partitions"))
