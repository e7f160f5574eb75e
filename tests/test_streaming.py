"""Streaming jobs over tables landed as several files: batching, restarts, late and repeated rows.

Every input here is made up for the test. Tables are folders whose files
carry increasing modification times, so the file stream source reads them
in the order they were landed, one file per micro-batch.
"""

import datetime as dt
import os
import random
import shutil
import time
from collections import Counter, defaultdict

import duckdb
import pytest

from keelson.plans import access, replication, syslog
from keelson.sources.store import file_stats
from keelson.sources.tables import read_table
from keelson.streaming import access_report, routing, windows
from tests.oracle import assert_same

SYSLOG_SCHEMA = "ts timestamp, host string, program string, facility string, severity int, message string"
TXN_SCHEMA = "run_id long, ts timestamp, worker int, kind string, latency_ms double, failed boolean"
SALES_SCHEMA = "sales_id long, good_id long, sales_qty int, sold_at timestamp"
SALE = "struct<sales_id:long,good_id:long,sales_qty:int,sold_at:timestamp>"
FEED_SCHEMA = (f"source string, table_name string, txn_id long, seq long, commit_ts timestamp, op string, "
               f"before {SALE}, after {SALE}")


def land(spark, folder, chunks, schema):
    """Append each chunk as one file; file ``i`` gets modification time ``base + i``."""
    base = 1_700_000_000
    seen = set()
    for i, rows in enumerate(chunks):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        for name in os.listdir(folder):
            if name.endswith(".parquet") and name not in seen:
                os.utime(os.path.join(folder, name), (base + i, base + i))
                seen.add(name)


def t(day, h, m, s, us=0):
    return dt.datetime(2026, 3, day, h, m, s, us)


def syslog_chunks():
    first = [
        (t(2, 10, 0, 0), "gw", "kernel", "kern", 1, "ALERT link down"),
        (t(2, 10, 0, 29, 999999), "gw", "kernel", "local6", 2, "ALERT flap"),
        (t(2, 10, 0, 30), "gw", "nginx", "local6", 6, "GET / ALERT"),
        (t(2, 10, 0, 30), "gw", "nginx", "local6", 6, "GET / ALERT"),
    ]
    second = [
        (t(2, 23, 59, 59, 999999), "db", "pg", "local6", None, "alert lower case"),
        (t(3, 0, 0, 0), "db", "pg", "daemon", 3, "no match at midnight"),
        (t(2, 10, 0, 5), "gw", "kernel", "kern", 0, "late ALERT"),
    ]
    third = [(t(3, 1, 0, 0), "db", "pg", "auth", 2, "ALERTALERT"), (None, "db", "pg", "kern", 1, "ALERT no time")]
    return [first, second, third]


def routed_model(rows):
    out = Counter()
    for r in rows:
        ts, host, program, facility, severity, message = r
        day = ts.date() if ts else None
        if severity is not None and severity <= 2:
            out[("critical", day, *r)] += 1
        if facility == "local6":
            out[("web", day, *r)] += 1
    return out


def as_counter(df):
    return Counter(tuple(r) for r in df.collect())


def test_routing_stream_restarts_and_continues(spark, tmp_path):
    data = str(tmp_path / "data")
    chunks = syslog_chunks()
    land(spark, f"{data}/syslog.parquet", chunks[:2], SYSLOG_SCHEMA)
    root = str(tmp_path / "routing")
    got = routing.syslog_stream_routing(spark, data, root=root)
    assert as_counter(got) == routed_model(chunks[0] + chunks[1])
    again = routing.syslog_stream_routing(spark, data, root=root)
    assert as_counter(again) == routed_model(chunks[0] + chunks[1])
    land(spark, f"{data}/syslog.parquet", chunks[2:], SYSLOG_SCHEMA)
    final = routing.syslog_stream_routing(spark, data, root=root)
    assert as_counter(final) == routed_model([r for c in chunks for r in c])
    batch = syslog.route(read_table(spark, data, "syslog"))
    assert final.count() == batch.count()


def alert_model(rows, word="ALERT"):
    groups = defaultdict(list)
    for ts, host, _, _, _, message in rows:
        if ts is not None and message is not None and word in message:
            start = dt.datetime.fromtimestamp((int(ts.replace(tzinfo=dt.timezone.utc).timestamp()) // 30) * 30,
                                              dt.timezone.utc).replace(tzinfo=None)
            groups[(host, start)].append(ts)
    return {k: (k[1] + dt.timedelta(seconds=30), len(v), min(v)) for k, v in groups.items()}


def test_keyword_alerts_windows_late_and_repeated_rows(spark, tmp_path):
    data = str(tmp_path / "data")
    chunks = syslog_chunks()
    land(spark, f"{data}/syslog.parquet", chunks, SYSLOG_SCHEMA)
    root = str(tmp_path / "alerts")
    for _ in range(2):
        got = {(r["host"], r["window_start"]): (r["window_end"], r["hits"], r["first_ts"])
               for r in windows.keyword_alerts(spark, data, root=root).collect()}
        assert got == alert_model([r for c in chunks for r in c])


def test_stream_throughput_counts_copies_once(spark, tmp_path):
    data = str(tmp_path / "data")
    rows = [
        (1, t(4, 8, 0, 0), 1, "buy", 10.0, False),
        (1, t(4, 8, 0, 5, 999999), 2, "buy", 30.0, False),
        (1, t(4, 8, 0, 5, 999999), 2, "buy", 30.0, False),
        (1, t(4, 8, 0, 6), 1, "buy", None, True),
        (1, t(4, 8, 0, 7), 1, "buy", None, False),
        (2, t(4, 8, 0, 1), 1, "sell", 5.0, False),
    ]
    late = [(1, t(4, 8, 0, 2), 3, "buy", 20.0, False), (1, t(4, 8, 0, 0), 1, "buy", 10.0, False)]
    land(spark, f"{data}/txn_log.parquet", [rows, late], TXN_SCHEMA)
    got = {(r["run_id"], r["window_start"]): tuple(r)[2:]
           for r in windows.stream_throughput(spark, data, root=str(tmp_path / "tp")).collect()}
    assert got == {
        (1, t(4, 8, 0, 0)): (3, 0, 0.5, 20.0, pytest.approx(8.16496580927726)),
        (1, t(4, 8, 0, 6)): (2, 1, 1 / 6, None, None),
        (2, t(4, 8, 0, 0)): (1, 0, 1 / 6, 5.0, 0.0),
    }


def _sale(i, good, qty):
    return (i, good, qty, t(1, 0, 0, 0))


def _change(seq, op, before, after, source="p_main"):
    return (source, "public.sales", seq, seq, t(10, 0, 0, seq), op, before, after)


def _sales_tables(spark, data):
    spark.createDataFrame([_sale(1, 10, 2), _sale(2, 11, 1), _sale(3, 10, 5)],
                          "sales_id long, good_id long, sales_qty int, sold_at timestamp") \
        .write.parquet(f"{data}/sales_snapshot.parquet")
    spark.createDataFrame([(10, "tea", 2.5), (11, "cup", 4.0)], "goods_id long, good_name string, good_price double") \
        .selectExpr("goods_id", "good_name", "CAST(good_price AS DECIMAL(12,2)) AS good_price") \
        .write.parquet(f"{data}/goods.parquet")
    spark.createDataFrame([(10, t(1, 0, 0, 0), 2.5), (11, t(1, 0, 0, 0), 4.0), (10, t(10, 0, 0, 3), 3.0)],
                          "goods_id long, valid_from timestamp, good_price double") \
        .selectExpr("goods_id", "valid_from", "CAST(good_price AS DECIMAL(12,2)) AS good_price") \
        .write.parquet(f"{data}/goods_prices.parquet")


def feed_chunks():
    return [
        [_change(1, "I", None, _sale(4, 11, 3)), _change(2, "U", _sale(1, 10, 2), _sale(1, 10, 7)),
         _change(2, "U", _sale(1, 10, 2), _sale(1, 10, 7))],
        [_change(3, "D", _sale(2, 11, 1), None), _change(4, "U", _sale(3, 10, 5), _sale(3, 11, 5))],
        [_change(5, "I", None, _sale(5, 10, 1)), _change(1, "I", None, _sale(6, 10, 9), source="p_other")],
    ]


def test_replica_batches_write_what_they_change(spark, tmp_path):
    rows = [(i, i % 7, i % 11, t(2, 8, 0, 0)) for i in range(50_000)]
    store = replication.ReplicaStore(spark, str(tmp_path / "replica"))
    store.start(spark.createDataFrame(rows, SALES_SCHEMA))

    def stored():
        return sum(size for _, size in file_stats(spark, str(tmp_path / "replica")))

    want, whole, written = {r[0]: r for r in rows}, stored(), []
    for n in range(1, 9):
        changed = [_change(3 * n, "U", _sale(n, 1, 1), _sale(n, 1, 100 + n)), _change(3 * n + 1, "D", _sale(n + 20, 1, 1), None),
                   _change(3 * n + 2, "I", None, _sale(100_000 + n % 3, 5, n))]
        before = stored()
        store.apply_batch(spark.createDataFrame(changed, FEED_SCHEMA))
        written.append(stored() - before)
        want.pop(n + 20)
        want[n], want[100_000 + n % 3] = _sale(n, 1, 100 + n), _sale(100_000 + n % 3, 5, n)
    assert max(written) < whole / 10
    assert {r.sales_id: tuple(r)[:3] for r in store.current().collect()} == {k: tuple(v)[:3] for k, v in want.items()}
    # A store that writes the table whole after every second batch holds the same rows.
    store = replication.ReplicaStore(spark, str(tmp_path / "compacted"), compact_batches=1)
    store.start(spark.createDataFrame(rows, SALES_SCHEMA))
    for n in range(3):
        store.apply_batch(spark.createDataFrame([_change(n, "U", _sale(5, 1, 1), _sale(5, 2, n))], FEED_SCHEMA))
    assert len(store.latest()[1]["changes"]) < 2 and store.current().where("sales_id = 5").first().sales_qty == 2
    assert store.current().count() == len(rows)


def _line(ip, when, url, status, size=100):
    return f'{ip} - - [{when:%d/%b/%Y:%H:%M:%S} +0000] "GET {url} HTTP/1.1" {status} {size} "-" "probe/1.0" "-"'


def access_chunks():
    a = "/var/log/web/a.log"
    b = "/var/log/web/b.log"
    first = [(a, 1, _line("10.0.0.1", t(2, 9, 0, 0), "/", 200)),
             (a, 2, _line("10.0.0.1", t(2, 9, 0, 1), "/x", 404)),
             (a, 3, "garbage line")]
    second = [(a, 4, _line("10.0.0.2", t(2, 9, 5, 0), "/", 503)),
              (a, 1, _line("10.0.0.1", t(2, 9, 0, 0), "/", 200))]
    third = [(b, 1, _line("10.0.0.3", t(2, 8, 0, 0), "/y", 200)),
             (a, 2, _line("10.0.0.1", t(2, 9, 0, 1), "/x", 404)),
             (b, 2, _line("10.0.0.1", t(2, 10, 0, 0), "/x", 302))]
    return [first, second, third]


def test_access_report_runs_incrementally(spark, tmp_path):
    data = str(tmp_path / "data")
    chunks = access_chunks()
    folder = f"{data}/access_log.parquet"
    land(spark, folder, chunks[:2], "file string, line_no long, value string")
    root = str(tmp_path / "report")
    access_report.access_hourly_report(spark, data, root=root)
    land(spark, folder, chunks[2:], "file string, line_no long, value string")
    got = access_report.access_hourly_report(spark, data, root=root)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW access_log AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    assert_same(got, con, access_report.ACCESS_HOURLY_REPORT_SQL)
    runs = sorted(os.listdir(f"{root}/runs"))
    assert len(runs) == 2
    second_run = spark.read.parquet(f"{root}/runs/{runs[1]}/report")
    entries = second_run.filter("section = 'entries'").first()
    assert entries["hits"] == 2
    errors_all = sum(spark.read.parquet(f"{root}/runs/{r}/errors").count() for r in runs)
    assert errors_all == access.error_requests_of(access.parse_access_lines(read_table(spark, data, "access_log"))).count()


def test_access_report_remembers_ranges_not_lines(spark, tmp_path):
    data, root = str(tmp_path / "data"), str(tmp_path / "report")

    def lines(numbers, file="/var/log/web/a.log"):
        return [(file, n, _line("10.0.0.1", t(2, 9, 0, 0), "/", 200)) for n in numbers]

    # Made-up deliveries: copies, a gap that is filled later, and lines that arrive backwards.
    chunks = [lines(range(1, 5001)), lines(range(6000, 5500, -1)) + lines(range(100, 200)),
              lines(range(4000, 6500)), lines(range(1, 50)) + lines([3, 1, 2], "/var/log/web/b.log")]
    folder = f"{data}/access_log.parquet"
    for n, chunk in enumerate(chunks):
        land(spark, folder, [chunk], "file string, line_no long, value string")
        report = access_report.access_hourly_report(spark, data, root=root)
        seen = {(file, line) for c in chunks[:n + 1] for file, line, _ in c}
        assert report.where("section = 'entries'").first().hits == len(seen)
    ledger = access_report.last_ledger(spark, f"{root}/batches", 10**9)
    assert sorted(map(tuple, ledger.collect())) == [("/var/log/web/a.log", 1, 6499), ("/var/log/web/b.log", 1, 3)]
    assert not os.path.exists(f"{root}/checkpoint/state")


def test_a_long_run_keeps_its_lock_and_a_killed_one_loses_it(spark, tmp_path):
    path = str(tmp_path / "run.lock")
    with access_report.RunLock(spark, path, stale_s=2) as lock:
        time.sleep(4)
        with pytest.raises(access_report.RunInProgress):
            access_report.RunLock(spark, path, stale_s=2).__enter__()
        lock.released.set()  # as if the process had been killed
        time.sleep(3)
        with access_report.RunLock(spark, path, stale_s=2) as other:
            assert other.held != lock.held


def test_access_report_keeps_second_run_out(spark, tmp_path):
    data = str(tmp_path / "data")
    land(spark, f"{data}/access_log.parquet", access_chunks()[:1], "file string, line_no long, value string")
    root = tmp_path / "report"
    root.mkdir()
    (root / "run.lock").write_text("")
    with pytest.raises(access_report.RunInProgress):
        access_report.access_hourly_report(spark, data, root=str(root))


def test_stream_rate_limit_passes_earliest_events(spark, tmp_path):
    from keelson.streaming import limits

    data = str(tmp_path / "data")
    first = [(t(5, 12, 0, s), "gw", "sshd", "auth", 6, f"m{s}") for s in (3, 5, 7, 9)]
    first += [(t(5, 12, 0, 40), "gw", None, "auth", 6, "no program"), (t(5, 12, 0, 41), "gw", None, "auth", 6, "x")]
    later = [(t(5, 12, 0, 1), "gw", "sshd", "auth", 6, "late early"),
             (t(5, 12, 0, 41), "gw", None, "auth", 6, "x"),
             (t(5, 15, 0, 0), "db", "pg", "daemon", 5, "far later")]
    land(spark, f"{data}/syslog.parquet", [first, later], SYSLOG_SCHEMA)
    root = str(tmp_path / "limit")
    got = {(r["host"], r["program"], r["window_start"]): tuple(r)[3:]
           for r in limits.stream_rate_limit(spark, data, burst=2, root=root).collect()}
    assert got == {("gw", "sshd", t(5, 12, 0, 0)): (5, 2, 3), ("gw", None, t(5, 12, 0, 30)): (3, 2, 1),
                   ("db", "pg", t(5, 15, 0, 0)): (1, 1, 0)}
    stored = spark.read.parquet(f"{root}/passed").select("program", "message").unionByName(
        spark.read.parquet(f"{root}/passed_tail").select("program", "message"))
    passed = stored.filter("program = 'sshd'").select("message").collect()
    assert sorted(r[0] for r in passed) == ["late early", "m3"]


def _knock(ts, src, port):
    return (ts, "gw", "kernel", "kern", 4, f"IN=eth0 SRC={src} DST=10.0.0.1 PROTO=TCP DPT={port}")


def test_stream_sequence_match_late_and_repeated_knocks(spark, tmp_path):
    from keelson.streaming import sequences

    data = str(tmp_path / "data")
    t0 = t(6, 9, 0, 0)
    t1 = t(6, 11, 0, 0)
    sec = dt.timedelta(seconds=1)
    first = [_knock(t0, "10.0.0.9", 1111), _knock(t0 + 2 * sec, "10.0.0.9", 2222),
             _knock(t0 + 2 * sec, "10.0.0.9", 2222),
             _knock(t0, "10.0.0.7", 1111), _knock(t0 + 3 * sec, "10.0.0.7", 2222),
             _knock(t0 + 12 * sec, "10.0.0.7", 3333),
             _knock(t0, "10.0.0.8", 1111), _knock(t0 + sec, "10.0.0.8", 3333),
             _knock(t0 + 2 * sec, "10.0.0.8", 2222), _knock(t0 + 3 * sec, "10.0.0.8", 3333)]
    second = [_knock(t0 + 4 * sec, "10.0.0.9", 3333),
              (t0 + dt.timedelta(hours=1), "gw", "sshd", "auth", 6, "Accepted key")]
    third = [_knock(t1, "10.0.0.9", 1111), _knock(t1 + 2 * sec, "10.0.0.9", 2222),
             _knock(t1 + 5 * sec, "10.0.0.9", 3333)]
    land(spark, f"{data}/syslog.parquet", [first, second, third], SYSLOG_SCHEMA)
    root = str(tmp_path / "knocks")
    got = {tuple(r) for r in sequences.stream_sequence_match(spark, data, delay="1 minute", root=root).collect()}
    assert got == {("gw", "10.0.0.9", t0, t0 + 4 * sec), ("gw", "10.0.0.9", t1, t1 + 5 * sec)}
    assert got == {tuple(r) for r in syslog.knock_sequence_match(spark, data).collect()}
    streamed = spark.read.parquet(f"{root}/matches").count()
    assert streamed == 1


@pytest.mark.parametrize("ports", [[7, 7, 8], [7, 7, 7], [7, 8, 7], [7, 7], [7, 8, 9]])
def test_repeated_ports_use_each_knock_once(spark, tmp_path, ports):
    from keelson.streaming import sequences

    rng = random.Random(sum(ports))
    # Made-up knocks over a week; some arrive in the next file, a little late.
    knocks, now = [], t(6, 0, 0, 0)
    for _ in range(1500):
        now += dt.timedelta(seconds=4000 if rng.random() < 0.1 else rng.choice([1, 2]))
        knocks.append((now, rng.choice(["10.0.0.1", "10.0.0.2"]), rng.choice([7, 7, 8, 9])))
    want = set()
    for src in ("10.0.0.1", "10.0.0.2"):
        own, i = [(ts, port) for ts, s, port in knocks if s == src], 0
        while i + len(ports) <= len(own):
            last = own[i + len(ports) - 1][0]
            hit = [port for _, port in own[i:i + len(ports)]] == ports and last - own[i][0] <= dt.timedelta(seconds=10)
            if hit:
                want.add(("gw", src, own[i][0], last))
            i += len(ports) if hit else 1
    chunks = [[] for _ in range(5)]
    for n, (ts, src, port) in enumerate(knocks):
        chunks[min(4, n // 300 + (rng.random() < 0.02))].append(_knock(ts, src, port))
    data = str(tmp_path / "data")
    land(spark, f"{data}/syslog.parquet", chunks, SYSLOG_SCHEMA)
    assert len(want) > 10
    assert {tuple(r) for r in syslog.knock_sequence_match(spark, data, ports).collect()} == want
    # The stream allows for the lateness between two files here.
    got = sequences.stream_sequence_match(spark, data, ports, delay="48 hours", root=str(tmp_path / "match")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def land_together(spark, folder, chunks, schema, digits=2):
    """Store each chunk as one file, named in order and all with the same modification time."""
    for i, rows in enumerate(chunks):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}-{i}")
        os.makedirs(folder, exist_ok=True)
        name = next(n for n in os.listdir(f"{folder}-{i}") if n.endswith(".parquet"))
        shutil.copy(f"{folder}-{i}/{name}", f"{folder}/part-{i:0{digits}d}.parquet")
        os.utime(f"{folder}/part-{i:0{digits}d}.parquet", (1_700_000_000, 1_700_000_000))


def test_access_report_reads_small_files_together(spark, tmp_path):
    data, root = str(tmp_path / "data"), str(tmp_path / "report")
    chunks = [[("/var/log/web/a.log", n, _line("10.0.0.1", t(2, 9, 0, n), "/", 200))] for n in range(6)]
    land_together(spark, f"{data}/access_log.parquet", chunks, "file string, line_no long, value string")
    report = access_report.access_hourly_report(spark, data, root=root)
    assert report.where("section = 'entries'").first().hits == 6
    assert len(os.listdir(f"{root}/batches")) == 1


def micro_batches(root):
    return len([n for n in os.listdir(f"{root}/checkpoint/commits") if n.isdigit()])


def test_throughput_reads_small_files_together(spark, tmp_path):
    data, root = str(tmp_path / "data"), str(tmp_path / "tp")
    chunks = [[(1, t(4, 8, n, 0), 1, "buy", 10.0, False)] for n in range(6)]
    land_together(spark, f"{data}/txn_log.parquet", chunks, TXN_SCHEMA)
    assert windows.stream_throughput(spark, data, root=root).count() == 6
    assert micro_batches(root) <= 2  # the rows, and the windows that they closed


@pytest.fixture
def six_alerts(spark, tmp_path):
    data = str(tmp_path / "data")
    chunks = [[(t(2, 4 * n, 0, 0), "gw", "kernel", "kern", 1, "ALERT link down")] for n in range(6)]
    land_together(spark, f"{data}/syslog.parquet", chunks, SYSLOG_SCHEMA)
    return data


def test_keyword_alerts_read_small_files_together(spark, tmp_path, six_alerts):
    root = str(tmp_path / "alerts")
    assert windows.keyword_alerts(spark, six_alerts, root=root).count() == 6
    assert micro_batches(root) <= 2


def test_sequence_match_reads_small_files_together(spark, tmp_path):
    from keelson.streaming import sequences

    data, root = str(tmp_path / "data"), str(tmp_path / "knocks")
    chunks = [[_knock(t(6, 9, 0, n), "10.0.0.9", port)] for n, port in enumerate([1111, 2222, 3333])]
    land_together(spark, f"{data}/syslog.parquet", chunks, SYSLOG_SCHEMA)
    assert sequences.stream_sequence_match(spark, data, root=root).count() == 1
    assert micro_batches(root) <= 2


def test_rate_limit_reads_small_files_together(spark, tmp_path, six_alerts):
    from keelson.streaming import limits

    root = str(tmp_path / "limit")
    assert limits.stream_rate_limit(spark, six_alerts, root=root).count() == 6
    assert micro_batches(root) <= 2


class CountedState:
    """The state of one key, as the stream hands it to a state function."""

    def __init__(self, watermark_ms=0):
        self.value, self.hasTimedOut, self.watermark_ms = None, False, watermark_ms

    exists = property(lambda self: self.value is not None)
    get = property(lambda self: self.value)

    def update(self, value):
        self.value = value

    def remove(self):
        self.value = None

    def setTimeoutTimestamp(self, at):
        assert at >= self.watermark_ms

    def getCurrentWatermarkMs(self):
        return self.watermark_ms


def test_rate_limit_keeps_many_windows_in_one_state():
    import pandas as pd

    from keelson.streaming import limits

    # Made-up events: 3 in each of 50 windows, 2 of them at first.
    rows = pd.DataFrame([("gw", None if w % 2 else "sshd", w * 30_000_000, w * 30_000_000 + e, "auth", None, f"m{e}")
                         for w in range(50) for e in (2, 1, 0)], columns=[*limits.KEY, *limits.FIELDS])
    step, state = limits.limiter(2, 30_000_000), CountedState()
    early = rows["message"] == "m0"
    assert not list(step((0,), iter([rows[~early]]), state))
    assert not list(step((0,), iter([rows[early]]), state))
    state.watermark_ms, state.hasTimedOut = 20 * 30_000, True
    out = pd.concat(step((0,), iter([]), state))
    assert sorted(out["window_us"].unique()) == [w * 30_000_000 for w in range(20)]
    assert set(out["events"]) == {3} and sorted(out["message"]) == ["m0"] * 20 + ["m1"] * 20
    assert len(state.value[0]) == 60


def test_sequence_match_keeps_many_sources_in_one_state():
    import pandas as pd

    from keelson.streaming import sequences

    # Made-up knocks: 50 sources hit three ports, one a second; the last port comes later.
    rows = pd.DataFrame([("gw", f"10.0.0.{s}", s * 1_000_000 + p, p, f"k{p}") for s in range(50) for p in (1, 2, 3)],
                        columns=["host", "src", "ts_us", "port", "row"])
    step, state = sequences.matcher([1, 2, 3], 10_000_000), CountedState()
    assert not list(step((0,), iter([rows[rows["port"] < 3]]), state))
    state.watermark_ms = 30_000
    out = pd.concat(step((0,), iter([rows[rows["port"] == 3], rows[rows["port"] == 3]]), state))
    assert sorted(out["src"]) == sorted(f"10.0.0.{s}" for s in range(20))
    assert (out["last_us"] - out["first_us"] == 2).all() and len(state.value[0]) == 90


def test_access_report_reads_new_lines_once(spark, tmp_path):
    # Made-up lines; one has no file, one no number, one is cut off, one comes twice.
    good = _line("10.0.0.1", t(2, 9, 0, 0), "/", 404)
    rows = [("a.log", 1, good), ("a.log", 1, good), ("a.log", 2, "cut off"), (None, 3, good), ("a.log", None, good)]
    lines = spark.createDataFrame(rows, "file string, line_no long, value string")
    nothing = access_report.last_ledger(spark, str(tmp_path), 1)
    assert access_report.unread_lines(lines, nothing) is lines
    later = spark.createDataFrame([("a.log", 3, 9), ("b.log", 1, 9)], access_report.LEDGER)
    assert access_report.unread_lines(lines, later) is lines
    seen = spark.createDataFrame([("a.log", 1, 1)], access_report.LEDGER)
    assert access_report.unread_lines(lines, seen).count() == 3

    spark.createDataFrame(rows, lines.schema).write.parquet(f"{tmp_path}/lines")
    parsed = access.parse_access_lines(spark.read.parquet(f"{tmp_path}/lines"))
    partials = access_report.batch_partials(parsed)
    assert partials._jdf.queryExecution().executedPlan().toString().count("FileScan") == 3
    at = t(2, 9, 0, 0)
    assert sorted(map(tuple, partials.collect()), key=str) == sorted([
        ("entries", None, 4, at, at), ("errors", None, 3, None, None), ("status", "404", 3, None, None),
        ("ip", "10.0.0.1", 3, None, None), ("url", "/", 3, None, None)], key=str)
    for none in (parsed.where("false"), parsed.where("malformed")):
        assert sorted(map(tuple, access_report.batch_partials(none).collect())) == [
            ("entries", None, none.count(), None, None), ("errors", None, 0, None, None)]
