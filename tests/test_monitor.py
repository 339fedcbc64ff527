"""Log monitoring: decoding, literal error matching at any position, alerts and reports."""

import base64
import datetime as dt
import gzip
import json

from starload import schemas
from starload.operators import asof, monitor
from starload.plans import logs
from starload.warehouse import Warehouse
from tests.compare import spark_bag


def delivery(batch_id, messages, kind="DATA_MESSAGE", received=dt.datetime(2024, 3, 1, 12)):
    # A made-up log delivery in the shape the log service sends.
    payload = {"messageType": kind, "owner": "1", "logGroup": "/fn/x", "logStream": "s",
               "subscriptionFilters": ["f"],
               "logEvents": [{"id": str(i), "timestamp": 1709294400000 + i, "message": m}
                             for i, m in enumerate(messages)]}
    data = base64.b64encode(gzip.compress(json.dumps(payload).encode())).decode()
    return (batch_id, received, "/fn/x", data)


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.LOG_BATCHES)


def test_alerts_at_every_position(spark, scratch):
    rows = [delivery(1, ["START", "[ERROR] boom"]),
            delivery(2, ["[ERROR] first", "ok"]),
            delivery(3, ["[ERROR] a", "[ERROR] b", "end"]),
            delivery(4, ["[error] lower", "ERROR alone", "x"]),
            delivery(5, ["only one"]),
            delivery(6, []),
            delivery(7, ["trailing [ERROR]"]),
            (8, dt.datetime(2024, 3, 1), "/fn/x", "bm90IGd6aXA="),
            (9, dt.datetime(2024, 3, 1), "/fn/x", "H4sIAAAA")]
    wh = Warehouse(spark, scratch)
    events = logs.decode_logs(frame(spark, rows), wh, "l1")
    got = {r.batch_id: (r.error_events, r.first_error_pos, json.loads(r.notification),
                        r.status_code)
           for r in monitor.alerts(monitor.error_events(events)).collect()}
    note = {"default": monitor.NOTIFICATION_TEXT}
    assert got == {1: (1, 1, note, 400), 2: (1, 0, note, 400), 3: (2, 0, note, 400),
                   7: (1, 0, note, 400)}
    second_only = {r.batch_id for r in monitor.alerts(monitor.error_events(events), position=1)
                   .collect()}
    assert second_only == {1, 3}
    quarantined = {r.batch_id for r in wh.read(logs.QUARANTINE, schemas.LOG_BATCHES).collect()}
    assert quarantined == {8, 9}
    first = events.where("batch_id = 1 and pos = 1").first()
    assert first.event_time == dt.datetime(2024, 3, 1, 12, 0, 0, 1000)


def test_deliveries_are_decoded_once_and_few_at_a_time(spark):
    events = monitor.log_events(monitor.with_payload(frame(spark, [delivery(1, ["a", "[ERROR] b"])])))
    errors = monitor.error_events(events)
    assert errors.count() == 1
    plan = errors._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("BatchEvalPython") == 1 and "ArrowEvalPython" not in plan


def test_cursor_in_force_at_each_alert(spark):
    alerts = spark.createDataFrame(
        [(1, dt.datetime(2024, 3, 1, 5)), (2, dt.datetime(2024, 3, 3, 0)),
         (3, dt.datetime(2024, 2, 1)), (4, dt.datetime(2024, 3, 1, 10))],
        "batch_id long, received_at timestamp_ntz")
    history = spark.createDataFrame(
        [(1, "c", "'2024-03-01 00:00:00'", dt.datetime(2024, 3, 1, 4)),
         (2, "c", "'None'", dt.datetime(2024, 3, 1, 10)),
         (3, "c", "'2024-03-02 00:00:00'", dt.datetime(2024, 3, 2, 9))], schemas.CURSOR_LOG)
    got = {r.batch_id: r.version for r in asof.latest_version_at(alerts, "received_at", history)
           .collect()}
    assert got == {1: 1, 2: 3, 3: None, 4: 2}


def test_report_and_signature_fields(spark):
    rows = [delivery(1, ["REPORT RequestId: 2683e2db-43d0-074d-f8db-43e21e027243\t"
                         "Duration: 12.5 ms\tBilled Duration: 13 ms\tMemory Size: 128 MB\t"
                         "Max Memory Used: 70 MB\t",
                         " [ERROR] 2024-03-01T00:07:22.000Z 2683e2db-43d0-074d-f8db-43e21e027243"
                         " failed after 3 tries \n"])]
    events = monitor.log_events(monitor.with_payload(frame(spark, rows)))
    report = monitor.run_reports(events).first()
    assert (report.duration_ms, report.max_memory_mb) == (12.5, 70)
    from pyspark.sql import functions as F
    sig = monitor.error_events(events).select(monitor.error_signature(F.col("message"))).first()[0]
    assert sig == "[ERROR] <ts> <id> failed after # tries"


def test_backlog_matches_brute_force(spark):
    """Made-up history: saved out of order, with invalid values, and a cursor ahead of a failure."""
    def at(day, hour, second=0):
        return dt.datetime(2024, 3, day, hour, 0, second)

    history = [(1, "'2024-03-02 05:00:00'", at(2, 6)), (2, "'None'", at(3, 1)),
               (4, "'2024-03-05 00:00:00'", at(4, 1)), (3, "'2024-03-03 02:00:00'", at(4, 2))]
    inserted = [at(1, 3), at(2, 5), at(2, 5), at(2, 7), at(3, 2), at(3, 2), at(3, 9), at(6, 1)]
    failures = [(i, t) for i, t in enumerate(
        [at(1, 2), at(1, 4), at(2, 6), at(3, 2), at(3, 2), at(4, 1), at(4, 3), at(7, 0, 30)])]
    valid = [(v, dt.datetime.fromisoformat(text.strip("'")), saved) for v, text, saved in history
             if "None" not in text]
    want = []
    for batch, failed in failures:
        before = [(v, cursor) for v, cursor, saved in valid if saved <= failed]
        cursor = max(before)[1] if before else None
        later = [saved for _, _, saved in valid if saved > failed]
        waiting = sum((cursor is None or t > cursor) and t <= failed for t in inserted)
        recovered = min(later) if later else None
        want.append((batch, failed, cursor, waiting, recovered,
                     (recovered - failed).total_seconds() if recovered else None))
    got = logs.backlog(
        spark.createDataFrame(failures, "batch_id long, failed_at timestamp_ntz"),
        spark.createDataFrame(history, "version long, value string, saved_at timestamp_ntz"),
        spark.createDataFrame([(t,) for t in inserted], "create_time timestamp_ntz"))
    assert sorted(map(tuple, got.collect())) == want


def test_every_alert_has_a_backlog(spark, sf001):
    got = logs.failure_backlog(spark, sf001)
    assert spark_bag(got.select("batch_id")) == spark_bag(
        logs.log_error_alerts(spark, sf001).select("batch_id"))
