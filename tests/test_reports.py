"""Reports without SQL of their own, against plain Python over the same rows."""

import datetime as dt
import json
import math
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from keelson.plans import cluster, loadtest, replication, sales, segments
from keelson.sources.tables import read_table


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def replayed(spark, data):
    """Both replicated tables row by row, with what each change met: states, conflicts and replaced rows."""
    owner = {"_main": "public.sales", "_arch": "public.sales_archive"}
    live = {"public.sales": {r.sales_id: (tuple(r), None) for r in read_table(spark, data, "sales_snapshot").collect()},
            "public.sales_archive": {}}
    changes = {(r.source, r.seq): r for r in read_table(spark, data, "row_changes").collect()
               if owner.get(r.source[-5:]) == r.table_name}
    conflicts, replaced = [], Counter()
    for (source, seq), r in sorted(changes.items()):
        table = live[r.table_name]
        old = r.before.sales_id if r.before else None
        new = r.after.sales_id if r.after else None
        if r.op == "I" and new in table and r.table_name == "public.sales":
            conflicts.append((source, seq, r.txn_id, r.commit_ts, new, table[new][1]))
        if r.op in "UD" and old != (new if r.op == "U" else None) and old in table:
            del table[old]
            replaced[r.table_name] += 1
        if r.op in "IU" and new is not None:
            replaced[r.table_name] += new in table
            table[new] = (tuple(r.after), seq)
    return live, conflicts, replaced


def test_replication_reports(spark, data):
    live, conflicts, replaced = replayed(spark, data)
    merged = [tuple(r) for r in replication.feed_merge_publishers(spark, data).collect()]
    assert sorted(merged, key=str) == sorted(((t, *row) for t in live for row, _ in live[t].values()), key=str)
    assert sorted(map(tuple, replication.key_conflicts(spark, data).collect())) == sorted(conflicts)
    churn = {r.table_name: tuple(r)[1:] for r in replication.churn_report(spark, data).collect()}
    assert churn == {t: (len(rows), replaced[t], replaced[t] > 50 + 0.2 * len(rows)) for t, rows in live.items()}


def test_column_profile_and_storage_report(spark, data):
    rows = segments.segments(spark, data).collect()
    for r in segments.profile_columns(spark, data).collect():
        values = [row[r.column_name] for row in rows]
        known = [v for v in values if v is not None]
        assert r.nulls == len(values) - len(known) and r.distinct_values == len(set(known))
    report = {r.fare_conditions: r for r in segments.storage_report(spark, data).collect()}
    count = Counter(r.fare_conditions for r in rows)
    assert {c: r.rows for c, r in report.items()} == {c: count[c] for c in segments.CLASSES if count[c]}
    assert math.isclose(sum(r.share for r in report.values()), 1) and all(r.files > 0 < r.bytes for r in report.values())


def test_approximate_percentiles_are_near_in_rank(spark, data):
    latencies = defaultdict(list)
    for r in set(read_table(spark, data, "txn_log").collect()):
        if not r.failed and r.latency_ms is not None:
            latencies[r.run_id].append(r.latency_ms)
    got = loadtest.approx_latency_percentiles(spark, data).collect()
    assert {r.run_id: r.n for r in got} == {run: len(own) for run, own in latencies.items()}
    for r in got:
        own = latencies[r.run_id]
        for value, share in ((r.p50, 0.5), (r.p95, 0.95), (r.p99, 0.99)):
            below, up_to = sum(v < value for v in own), sum(v <= value for v in own)
            assert below - 1 - 0.001 * len(own) <= share * len(own) <= up_to + 1 + 0.001 * len(own)


def test_collated_names_and_made_rows(spark, data):
    goods = Counter(r.good_name for r in read_table(spark, data, "goods").collect())
    got = {r.good_name: (r.position, r.n_goods) for r in sales.goods_names_collated(spark, data).collect()}
    assert {name: n for name, (_, n) in got.items()} == goods
    assert min(p for p, _ in got.values()) == 1 and max(p for p, _ in got.values()) <= len(goods)
    cyrillic = [name for name in got if re.fullmatch("[а-я]+", name)]
    assert sorted(cyrillic) == sorted(cyrillic, key=lambda name: got[name][0])
    made = sales.synthetic_sales_rows(spark, data, 5000)
    rows = made.collect()
    assert sorted(r.sales_id for r in rows) == list(range(1, 5001)) and sorted(rows) == sorted(made.repartition(3).collect())
    ids = {r.goods_id for r in read_table(spark, data, "goods").collect()}
    assert {r.good_id for r in rows} <= ids and {r.sales_qty for r in rows} <= set(range(1, 11))


def test_failovers(spark, data):
    docs = defaultdict(list)
    for r in set(read_table(spark, data, "cluster_status").collect()):
        try:
            doc = json.loads(r.doc)
        except ValueError:
            continue
        docs[doc["scope"]].append((r.ts, r.node, r.doc, doc["members"]))
    want = []
    for scope, own in docs.items():
        last, without, n = None, False, 0
        for ts, _, _, members in sorted(own, key=lambda d: d[:3]):
            leaders = [m for m in members if m["role"] == "leader"]
            without |= not leaders
            if len(leaders) != 1:
                continue
            if last and (without or last[1]["name"] != leaders[0]["name"]):
                n += 1
                places = [int(m["lsn"].split("/")[0], 16) * 2**32 + int(m["lsn"].split("/")[1], 16) if m and m.get("lsn") else None
                          for m in (last[1], next((m for m in last[2] if m["name"] == leaders[0]["name"]), None))]
                behind = None if None in places else places[0] - places[1]
                gap = (ts - last[0]).total_seconds()
                want.append((scope, n, last[1]["name"], leaders[0]["name"], last[0], ts, gap, behind, gap <= 300, None if behind is None else behind <= 0))
            last, without = (ts, leaders[0], members), False
    assert want and sorted(map(tuple, cluster.failover_report(spark, data).collect())) == sorted(want)
