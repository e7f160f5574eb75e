"""Inputs, made up for the tests, on which a job's rule shows."""

import datetime as dt
import os
import time

import pytest

from keelson.plans import access, cluster, segments, syslog
from keelson.streaming.access_report import RunInProgress, RunLock

LINE = '10.0.0.{} - - [05/Mar/2026:12:00:00 +0000] "GET / HTTP/1.1" 200 {} "-" "-"'


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day, hours=hour, minutes=minute)


def land(spark, path, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(path))


def test_thin_history_keeps_the_latest_weeks(spark, tmp_path):
    land(spark, tmp_path / "cluster_status.parquet", [(at(7 * w), "n1", f"{w}") for w in range(7, 13)],
         "ts timestamp, node string, doc string")
    kept = cluster.thin_history(spark, str(tmp_path), days=0, weeks=2, last=0).collect()
    assert {r.ts.replace(tzinfo=dt.timezone.utc) for r in kept} == {at(77), at(84)}


def test_replica_lag_orders_samples_of_one_time(spark, tmp_path):
    def doc(behind):
        return ('{"scope":"s","members":[{"name":"a","role":"leader","lsn":"0/%X"},'
                '{"name":"b","role":"replica","lsn":"0/0"}]}' % behind)
    big = 5 << 20
    land(spark, tmp_path / "cluster_status.parquet",
         [(at(0), "n", doc(1)), (at(0), "n", doc(big)), (at(0, 1), "n", doc(big))], "ts timestamp, node string, doc string")
    assert cluster.replica_lag(spark, str(tmp_path)).first().behind_s == 3600


def test_distinct_clients_are_exact_below_a_hundred(spark, tmp_path):
    rows = [("f", i, LINE.format(i % 99, 1).replace("12:00", f"{i // 99:02d}:00")) for i in range(99 * 20)]
    land(spark, tmp_path / "access_log.parquet", rows, "file string, line_no long, value string")
    assert {r.clients for r in access.approx_distinct_clients(spark, str(tmp_path)).collect()} == {99}


def test_oversized_byte_count_is_null(spark, tmp_path):
    land(spark, tmp_path / "access_log.parquet", [("f", 1, LINE.format(1, "9" * 23))], "file string, line_no long, value string")
    row = access.access_log_parse(spark, str(tmp_path)).first()
    assert row.bytes is None and row.status == 200


def test_summary_can_be_refreshed_again(spark, tmp_path, data_root):
    for _ in range(2):
        out = segments.segments_class_summary_refresh(spark, os.path.join(data_root, "odd"), str(tmp_path / "s"))
        assert out.count() > 0
    assert spark.newSession().table("segments_class_summary").count() == out.count()


SYSLOG = "ts timestamp, host string, program string, facility string, severity int, message string"


@pytest.mark.parametrize("pattern, found", [(r"%\F%", 1), (r"a\%b", 1), (r"%\\", 1), ("%", 4)])
def test_needless_escapes_in_patterns(spark, tmp_path, pattern, found):
    land(spark, tmp_path / "syslog.parquet", [(at(0), "h", "p", "f", 1, m) for m in ("xFy", "a%b", "a1b", "end\\")], SYSLOG)
    assert syslog.syslog_message_pattern(spark, str(tmp_path), pattern).count() == found


def test_csv_and_archive_tell_empty_marker_and_null_apart(spark, tmp_path):
    rows = [(at(0), "h", p, "f", 1, m) for p, m in ((None, "\\N"), ("", "\\\\N"), ("=", None), ("==", ""))]
    land(spark, tmp_path / "syslog.parquet", rows, SYSLOG)
    back = syslog.syslog_csv_round_trip(spark, str(tmp_path), str(tmp_path / "csv")).collect()
    assert {(r.program, r.message) for r in back} == {(r[2], r[5]) for r in rows}
    stored = syslog.syslog_archive(spark, str(tmp_path), str(tmp_path / "archive")).collect()
    assert {(r.program, r.events) for r in stored} == {(None, 1), ("", 1), ("=", 1), ("==", 1)}


def test_passed_events_are_stored(spark, tmp_path):
    land(spark, tmp_path / "syslog.parquet", [(at(0), "h", "p", "f", 1, str(i)) for i in range(5)], SYSLOG)
    syslog.syslog_rate_limit(spark, str(tmp_path), burst=3, out_dir=str(tmp_path / "passed")).collect()
    assert spark.read.parquet(str(tmp_path / "passed")).count() == 3


def test_lock_of_a_killed_run_is_passed_over(spark, tmp_path):
    path = tmp_path / "run.lock"
    path.write_text("")
    with pytest.raises(RunInProgress), RunLock(spark, str(path)):
        pass
    os.utime(path, (time.time() - 7200,) * 2)
    with RunLock(spark, str(path)) as lock:
        lock.renew()
        with pytest.raises(RunInProgress), RunLock(spark, str(path)):
            pass
    assert sorted(os.listdir(tmp_path)) == ["run.lock"]
