"""Jobs without reference SQL, checked against plain-Python readings of the same rules."""

import base64
import binascii
import datetime as dt
import gzip
import json
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starload.functions import times
from starload.plans import feeds, logs, records, reports
from starload.sources import json_text
from starload.sources.tables import read_table
from tests.compare import spark_bag

NOTE = {"default": "the lambda video-stream-producer has error."}


def decode(data):
    try:
        text = gzip.decompress(base64.b64decode(data, validate=True)).decode("utf-8")
        payload = json.loads(text)
    except (binascii.Error, ValueError, OSError, EOFError, zlib.error):
        return None
    return payload if isinstance(payload, dict) else None


def py_events(spark, folder):
    batches = read_table(spark, folder, "log_batches").collect()
    out, decoded = [], {}
    for b in batches:
        payload = decode(b.data)
        decoded[b.batch_id] = (b, payload)
        for pos, e in enumerate((payload or {}).get("logEvents") or []):
            out.append((b.batch_id, pos, payload.get("messageType"), e.get("id"), e.get("timestamp"),
                        e.get("message"), b.received_at))
    return out, decoded


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_log_jobs(spark, request, data):
    folder = request.getfixturevalue(data)
    events, decoded = py_events(spark, folder)
    got = {(r.batch_id, r.pos): r for r in logs.decode_log_batches(spark, folder).collect()}
    assert set(got) == {(e[0], e[1]) for e in events}
    for e in events:
        r = got[(e[0], e[1])]
        assert (r.message_type, r.event_id, r.message) == (e[2], None if e[3] is None else
                                                            str(e[3]), e[5])
        assert r.event_time == dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=e[4])
    errors = [e for e in events if "[ERROR]" in e[5]]
    assert spark_bag(logs.detect_error_events(spark, folder)) == Counter(
        (e[0], e[1], e[5]) for e in errors)
    per_batch = defaultdict(list)
    for e in errors:
        per_batch[e[0]].append(e[1])
    alerts = {r.batch_id: (r.error_events, r.first_error_pos, json.loads(r.notification),
                           r.status_code) for r in logs.log_error_alerts(spark, folder).collect()}
    assert alerts == {b: (len(p), min(p), NOTE, 400) for b, p in per_batch.items()}
    hours = defaultdict(lambda: [0, 0, 0])
    for batch_id, (b, payload) in decoded.items():
        h = hours[b.received_at.replace(minute=0, second=0, microsecond=0)]
        h[0] += 1
        h[1] += payload is None
        h[2] += batch_id in per_batch
    got_hours = {r.hour: (r.batches, r.undecodable, r.error_batches, r.error_rate)
                 for r in logs.error_batches_per_hour(spark, folder).collect()}
    assert got_hours == {h: (a, u, e, e / a) for h, (a, u, e) in hours.items()}


def test_error_groups_and_run_stats(spark, sf001):
    events, _ = py_events(spark, sf001)

    def signature(m):
        m = m.strip()
        m = re.sub(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}",
                   "<id>", m)
        m = re.sub(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z", "<ts>", m)
        return re.sub(r"[0-9]+", "#", m)

    groups = defaultdict(lambda: [0, set(), None])
    for e in events:
        if "[ERROR]" in e[5]:
            g = groups[signature(e[5])]
            g[0] += 1
            g[1].add(e[0])
            g[2] = e[6] if g[2] is None else min(g[2], e[6])
    got = {r.signature: (r.events, r.batches, r.first_seen)
           for r in logs.error_message_groups(spark, sf001).collect()}
    assert got == {s: (n, len(b), t) for s, (n, b, t) in groups.items()}

    days = defaultdict(list)
    for e in events:
        if e[5].startswith("REPORT RequestId:"):
            d = float(re.search(r"(?<!Billed )Duration: ([0-9.]+) ms", e[5]).group(1))
            m = int(re.search(r"Max Memory Used: ([0-9]+) MB", e[5]).group(1))
            days[e[6].date()].append((d, m))
    stats = {r.day: (r.runs, round(r.avg_duration_ms, 6), r.max_duration_ms, r.max_memory_mb)
             for r in logs.extractor_run_stats(spark, sf001).collect()}
    assert stats == {d: (len(v), round(sum(x for x, _ in v) / len(v), 6), max(x for x, _ in v),
                         max(m for _, m in v)) for d, v in days.items()}


def test_failure_report_names_the_cursor_in_force(spark, sf001):
    history = read_table(spark, sf001, "cursor_log").collect()
    received = {r.batch_id: r.received_at for r in read_table(spark, sf001, "log_batches")
                .collect()}
    for r in logs.failure_report(spark, sf001).collect():
        at = received[r.batch_id]
        eligible = [h for h in history if h.saved_at <= at]
        want = max(eligible, key=lambda h: h.version).value if eligible else None
        assert r.cursor_value == want
        assert r.failure_time == at.strftime("%Y-%m-%d %H:%M:%S")
        assert r.subject == "Lambda function alart"
        assert (want or "") in r.body and r.failure_time in r.body


def strict_b64_utf8(data):
    try:
        return base64.b64decode(data, validate=True).decode("utf-8")
    except (binascii.Error, ValueError, UnicodeDecodeError):
        return None


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_stream_record_decoding(spark, request, data):
    folder = request.getfixturevalue(data)
    want = Counter()
    for b in read_table(spark, folder, "record_batches").collect():
        for pos, rec in enumerate(b.records):
            payload = strict_b64_utf8(rec.data) if rec.data is not None else None
            want[(b.batch_id, pos, rec.partition_key, rec.sequence_number, payload,
                  payload is not None)] += 1
    assert spark_bag(records.decode_stream_records(spark, folder)) == want


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_json_projection_and_violations(spark, request, data):
    folder = request.getfixturevalue(data)
    rows = []
    for f in read_table(spark, folder, "json_files").collect():
        for k, doc in enumerate(json_text.split_body(f.body) or []):
            value = json.loads(doc)

            def pick(key):
                v = value.get(key) if isinstance(value, dict) else None
                if v is None or isinstance(v, str):
                    return v
                return json.dumps(v)

            rows.append((f.file_name, k + 1, pick("DATETIME"), pick("VIDEOTITLE"), pick("EVENTS")))

    def too_long(r):
        return any(v is not None and len(v) > n for v, n in zip(r[2:], (30, 200, 150)))

    kept = Counter(r for r in rows if not too_long(r))
    assert spark_bag(feeds.json_documents_to_raw(spark, folder)) == kept
    iso = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z\Z")

    def parses(s):
        if s is None or not iso.match(s):
            return False
        try:
            dt.datetime.strptime(s[:23], "%Y-%m-%dT%H:%M:%S.%f")
            return True
        except ValueError:
            return False

    starts = [r for r in rows if r[4] is not None and "206" in r[4] and r[3] is not None
              and "|" in r[3]]
    want = {("datetime", "too_long"): sum(r[2] is not None and len(r[2]) > 30 for r in rows),
            ("videotitle", "too_long"): sum(r[3] is not None and len(r[3]) > 200 for r in rows),
            ("events", "too_long"): sum(r[4] is not None and len(r[4]) > 150 for r in rows),
            ("datetime", "unparseable_start"): sum(not parses(r[2]) for r in starts)}
    got = {(r.column_name, r.rule): r.rows for r in feeds.contract_violations(spark, folder)
           .collect()}
    assert got == want


def test_sketches_within_their_bounds(spark, sf001):
    washed = reports._washed(spark, sf001, keep=("create_time",))
    day = times.day_of(F.col("event_time"))
    exact = {r.day: (r.starts, r.videos) for r in washed.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("starts"), F.count_distinct("video").alias("videos")).collect()}
    for r in reports.approx_distinct_videos_per_day(spark, sf001).collect():
        starts, videos = exact[r.day]
        assert r.starts == starts and abs(r.videos_estimate - videos) <= 0.05 * videos
    lags = defaultdict(list)
    for r in washed.select("platform", times.lag_seconds(F.col("create_time"),
                                                         F.col("event_time")).alias("lag"))\
            .collect():
        lags[r.platform].append(r.lag)
    for r in reports.approx_ingest_lag_quantiles(spark, sf001).collect():
        values = sorted(lags[r.platform])
        n = len(values)
        assert r.starts == n
        for q, got in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)
    titles = Counter(r.videotitle for r in read_table(spark, sf001, "video_init")
                     .where("videotitle is not null").collect())
    total = sum(titles.values())
    got = {r.videotitle: r.rows_estimate for r in reports.approx_top_titles(spark, sf001)
           .collect()}
    for title, n in titles.items():
        if n >= 0.01 * total:
            assert title in got
    for title, est in got.items():
        assert titles[title] >= 0.005 * total and abs(est - titles[title]) <= 0.005 * total


def test_quality_reports(spark, sf001):
    from tests import csv_oracle
    from starload.plans import quality
    want = set()
    for f in read_table(spark, sf001, "csv_files").collect():
        recs = csv_oracle.split_records(f.body)
        bad = [k for k, r in enumerate(recs) if csv_oracle.strict_bad(r)]
        if bad:
            want.add(("csv", f.file_name, bad[0] + 1))
    for f in read_table(spark, sf001, "json_files").collect():
        if json_text.split_body(f.body) is None:
            want.add(("json", f.file_name, None))
    got = {(r.feed, r.file_name, r.first_bad_record)
           for r in quality.skipped_file_report(spark, sf001).collect()}
    assert got == want
    checks = {r.check: r.ok for r in quality.star_integrity_report(spark, sf001).collect()}
    assert len(checks) == 4 and all(checks.values())
    docs = Counter()
    for f in read_table(spark, sf001, "json_files").collect():
        for d in json_text.split_body(f.body) or []:
            docs[d] += 1
    got = {r.document: r.copies for r in quality.repeated_json_documents(spark, sf001).collect()}
    assert got == {d: n for d, n in docs.items() if n > 1}


def test_minute_gaps(spark, sf001):
    from starload.operators import wash
    from starload.plans import quality
    washed = wash.wash(read_table(spark, sf001, "video_init"))
    present = sorted({r.datetime.replace(second=0, microsecond=0)
                      for r in washed.select("datetime").collect()})
    want = set()
    t, end, run = present[0], present[-1], []
    have = set(present)
    while t <= end:
        if t not in have and (not run or (t - run[-1]) == dt.timedelta(minutes=1)
                              and t.date() == run[-1].date()):
            run.append(t)
        elif t not in have:
            want.add((run[0].date(), run[0], run[-1], len(run)))
            run = [t]
        elif run:
            want.add((run[0].date(), run[0], run[-1], len(run)))
            run = []
        t += dt.timedelta(minutes=1)
    if run:
        want.add((run[0].date(), run[0], run[-1], len(run)))
    got = {tuple(r) for r in quality.minute_gaps_per_day(spark, sf001).collect()}
    assert got == want
