"""Batching, delivery accounting and response classification with in-process endpoints."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from touchpay.operators import batching as B
from touchpay.operators import delivery as D
from touchpay.plans.replay import delivery_history, replay, resend_failed

AS_OF = 1706659200


class FailSecondBatch:
    """A made-up endpoint for the test: rejects every request whose data starts with the
    401st event (the second batch) with an error object, accepts the rest."""

    def __call__(self, path, body):
        data = json.loads(body)["data"]
        if data and data[0]["custom_data"]["order_id"] == "o401":
            return 200, json.dumps({"error": {"message": "bad batch", "code": 100}}), None
        return 200, json.dumps({"events_received": len(data)}), None


def purchase_rows(spark, n):
    rows = [(i, f"o{i}", "5.0", str(AS_OF - 60), "fb.1.1.x") for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "line_no bigint, order_id string, value string, event_time string, fbc string")


def test_801_rows_second_batch_fails(spark, tmp_path):
    run = replay(spark, purchase_rows(spark, 801), "web7d", "123456", FailSecondBatch(),
                 as_of_epoch=AS_OF, folder=str(tmp_path / "run"), pause=0)
    sizes = sorted((r.batch_no, r.event_count) for r in run.receipts.collect())
    assert sizes == [(0, 400), (1, 400), (2, 1)]
    s = run.summary.first()
    assert (s.processed, s.kept, s.sent, s.failed, s.skipped, s.success, s.test) == (801, 801, 401, 400, 0, False, True)
    # resuming the run posts nothing again
    again = replay(spark, purchase_rows(spark, 801), "web7d", "123456", FailSecondBatch(),
                   as_of_epoch=AS_OF, folder=str(tmp_path / "run"), pause=0)
    assert again.receipts.count() == 3


def test_no_rows_means_no_request(spark, tmp_path):
    empty = purchase_rows(spark, 0)
    run = replay(spark, empty, "offline62d", "654321", D.AcceptingTransport(), as_of_epoch=AS_OF,
                 folder=str(tmp_path / "empty"), test=True, pause=0)
    s = run.summary.first()
    assert run.receipts.count() == 0
    assert (s.processed, s.kept, s.sent, s.failed, s.success, s.test) == (0, 0, 0, 0, True, False)


def test_unknown_mode_and_missing_destination_are_refused(spark):
    import pytest

    with pytest.raises(ValueError):
        replay(spark, purchase_rows(spark, 1), "web30d", "123456", D.AcceptingTransport())
    with pytest.raises(ValueError):
        replay(spark, purchase_rows(spark, 1), "web7d", "", D.AcceptingTransport())


def test_request_body_shape(spark, tmp_path):
    run = replay(spark, purchase_rows(spark, 3), "web7d", "123456", D.AcceptingTransport(),
                 as_of_epoch=AS_OF, folder=str(tmp_path / "shape"), pause=0)
    from touchpay.plans.replay import _requests

    body = json.loads(_requests(run.events, "web7d", "123456", True, "").first().body)
    assert body["test_event_code"] == "TEST_0972d361"
    assert "access_token" not in body
    ev = body["data"][0]
    assert ev["user_data"] == {"fbc": "fb.1.1.x"}
    assert ev["custom_data"] == {"currency": "USD", "value": 5.0, "order_id": "o1"}
    assert "event_source_url" not in ev


def test_classify_responses(spark):
    rows = [
        (1, "r", "web7d", 0, 400, 200, '{"error":{"message":"m","code":190}}', None),
        (2, "r", "web7d", 1, 400, 200, '{"events_received":400,"messages":[{"type":"warning","message":"w1"},{"type":"info","message":"i"},{"type":"warning","message":"w2"}]}', None),
        (3, "r", "web7d", 2, 400, 200, "OK", None),
        (4, "r", "web7d", 3, 400, 200, '{"error":null,"events_received":400}', None),
        (5, "r", "web7d", 4, 400, 500, "<html>", None),
        (6, "r", "web7d", 5, 400, None, None, "timeout"),
        (7, "r", "web7d", 6, 12, 200, "", None),
    ]
    df = spark.createDataFrame(rows, "receipt_id bigint, run_id string, mode string, batch_no int, event_count int, http_status int, body string, transport_error string")
    got = {r.receipt_id: (r.outcome, r.error_message, r.error_code, r.warnings, r.failed_events)
           for r in D.classify_responses(df).collect()}
    assert got == {
        1: ("failed", "m", "190", 0, 400),
        2: ("sent", None, None, 2, 0),
        3: ("sent", None, None, 0, 0),
        4: ("sent", None, None, 0, 0),
        5: ("failed", None, None, 0, 400),
        6: ("failed", None, None, 0, 400),
        7: ("sent", None, None, 0, 0),
    }
    warnings = sorted((r.receipt_id, r.position, r.message) for r in D.receipt_warnings(df).collect())
    assert warnings == [(2, 1, "w1"), (2, 3, "w2")]
    run = D.outcomes_by_run(df).first()
    assert (run.batches, run.sent_events, run.failed_events, run.kept, run.success) == (7, 1212, 1200, 2412, False)


def test_rank_matches_row_number_across_ranges(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("line_no"), (F.col("id") % 2).alias("g"))
    ranked = B.rank_in_order(df, "line_no", by=["g"], width=64).collect()
    for g in (0, 1):
        mine = sorted((r.line_no, r.rank) for r in ranked if r.g == g)
        assert [r for _, r in mine] == list(range(1, len(mine) + 1))


def test_assign_batches_sizes(spark):
    df = spark.range(1, 802).withColumnRenamed("id", "line_no")
    got = B.assign_batches(df, 400).groupBy("batch_no").agg(F.count(F.lit(1)).alias("n"), F.max("position").alias("p"))
    assert sorted((r.batch_no, r.n, r.p) for r in got.collect()) == [(0, 400, 400), (1, 400, 400), (2, 1, 1)]
    import pytest

    with pytest.raises(ValueError):
        B.assign_batches(df, 0)


class StopAtThird:
    """A made-up endpoint for the test: notes each batch in a file, and ends the worker at the
    third until the file ``on`` exists."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, path, body):
        first = json.loads(body)["data"][0]["custom_data"]["order_id"]
        with open(f"{self.folder}/posted", "a") as log:
            log.write(first + "\n")
        if first == "o5" and not os.path.exists(f"{self.folder}/on"):
            raise SystemExit("stopped for the test")
        return 200, "{}", None


def test_stopped_run_resumes_after_its_receipts(spark, tmp_path):
    def run():
        return replay(spark, purchase_rows(spark, 9), "web7d", "123456", StopAtThird(str(tmp_path)), as_of_epoch=AS_OF,
                      folder=str(tmp_path / "run"), pause=0, batch_size=2, commit_every=1)

    with pytest.raises(Exception):
        run()
    (tmp_path / "on").touch()
    assert run().receipts.count() == 5
    posted = (tmp_path / "posted").read_text().split()
    assert posted.count("o1") == posted.count("o3") == posted.count("o7") == 1


def test_rows_without_or_with_repeated_numbers(spark, tmp_path):
    rows = purchase_rows(spark, 5)
    odd = rows.withColumn("line_no", F.when(F.col("line_no") < 3, 1).when(F.col("line_no") > 3, F.col("line_no")))
    for name, given in (("none", rows.drop("line_no")), ("odd", odd)):
        run = replay(spark, given, "web7d", "123456", D.AcceptingTransport(), as_of_epoch=AS_OF, folder=str(tmp_path / name), pause=0)
        s = run.summary.first()
        assert (s.kept, s.sent, s.failed) == (5, 5, 0)


def test_repeated_keys_do_not_hide_an_error(spark):
    body = '{"error": {"message": "no", "code": 7}, "a": 1, "a": 2}'
    row = (1, "r", "web7d", 0, 3, 200, body, None)
    kind = "receipt_id bigint, run_id string, mode string, batch_no int, event_count int, http_status int, body string, transport_error string"
    got = D.classify_responses(spark.createDataFrame([row], kind)).first()
    assert (got.outcome, got.error_message, got.error_code) == ("failed", "no", "7")


def test_bodies_that_are_not_json_are_no_errors(spark):
    bodies = {
        '{"error":{"message":"m"}} and more': "sent",
        '{"error":1}{"a":1}': "sent",
        '{"error":1},"b":{}': "sent",
        '{"error":{"message":"m"}': "sent",
        '[{"error":1}]': "sent",
        '{"error":{"a":1,"a":2}}\n': "failed",
        '{"error":{"message":"m"},"error":null}': "sent",
        '{"error":""}': "failed",
    }
    rows = [(i, "r", "web7d", i, 1, 200, b, None) for i, b in enumerate(bodies)]
    kind = "receipt_id bigint, run_id string, mode string, batch_no int, event_count int, http_status int, body string, transport_error string"
    got = D.classify_responses(spark.createDataFrame(rows, kind)).orderBy("receipt_id").collect()
    assert [r.outcome for r in got] == list(bodies.values())


class RefuseEven:
    """A made-up endpoint for the test: answers 500 to batches with an even number while ``down``."""

    def __init__(self, down=True, number=None):
        self.down, self.number = down, number

    def for_batch(self, batch_no):
        return RefuseEven(self.down, batch_no)

    def __call__(self, path, body):
        return (500, "", None) if self.down and self.number % 2 == 0 else (200, "{}", None)


def test_failed_batches_are_sent_again_until_all_are_accepted(spark, tmp_path):
    first = replay(spark, purchase_rows(spark, 11), "web7d", "123456", RefuseEven(), as_of_epoch=AS_OF,
                   folder=str(tmp_path / "run"), pause=0, batch_size=2, commit_every=2)
    assert (first.summary.first().sent, first.summary.first().failed) == (5, 6)
    options = {"batch_size": 4, "pause": 0, "commit_every": 1}
    second = resend_failed(spark, first.folder, "web7d", "123456", RefuseEven(), **options)
    got = {r.line_no: tuple(r)[2:] for r in delivery_history(first, second).collect()}
    again = {1: 0, 2: 0, 5: 0, 6: 0, 9: 1, 10: 1}
    assert got == {i: ((i - 1) // 2, "failed" if i in again else "sent", again.get(i)) for i in range(1, 12)}
    s = second.summary.first()
    assert (s.processed, s.kept, s.sent, s.failed) == (6, 6, 2, 4)
    third = resend_failed(spark, first.folder, "web7d", "123456", RefuseEven(down=False), **options)
    assert sorted(r.line_no for r in third.events.collect()) == [1, 2, 5, 6]
    assert resend_failed(spark, first.folder, "web7d", "123456", RefuseEven(), **options) is None


def test_each_group_of_batches_reads_its_own_files(spark, tmp_path):
    replay(spark, purchase_rows(spark, 10), "web7d", "123456", D.AcceptingTransport(), as_of_epoch=AS_OF,
           folder=str(tmp_path / "run"), pause=0, batch_size=1, commit_every=4)
    (written,) = (tmp_path / "run").glob("requests-*")
    held = {p.name: spark.read.parquet(str(p)).count() for p in written.glob("batch_group=*")}
    assert held == {"batch_group=0": 4, "batch_group=1": 4, "batch_group=2": 2}
