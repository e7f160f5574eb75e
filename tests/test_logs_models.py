"""Server-log records and lock graphs against plain Python models of their rules."""

import os
import re
from collections import defaultdict

import pytest

from keelson.operators.graph import chains
from keelson.plans import locks

PREFIX = re.compile(r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}) UTC \[(\d+)\] (?:(\S*)@(\S*) )?([^\s:]+):  (.*)\Z")
CONT = {"DETAIL": "detail", "HINT": "hint", "CONTEXT": "context", "STATEMENT": "statement", "QUERY": "statement"}


def model_records(lines):
    by_file = defaultdict(dict)
    for f, n, v in lines:
        by_file[f].setdefault(n, v)
    out = []
    for f, rows in by_file.items():
        rec = None
        start_pid = None
        for n in sorted(rows):
            v = rows[n]
            m = PREFIX.match(v)
            if m and (m.group(5) not in CONT or int(m.group(2)) != start_pid) or (rec is None and not m):
                if rec:
                    out.append(rec)
                rec = {"file": f, "line_no": n, "m": m, "parts": defaultdict(list), "cur": "message"}
                if m and m.group(5) not in CONT:
                    start_pid = int(m.group(2))
                rec["parts"]["message"].append(m.group(6) if m else re.sub(r"^\t", "", v))
            elif m:
                rec["cur"] = CONT[m.group(5)]
                rec["parts"][rec["cur"]].append(m.group(6))
            else:
                rec["parts"][rec["cur"]].append(re.sub(r"^\t", "", v))
        if rec:
            out.append(rec)
    rows = []
    for r in out:
        m = r["m"]
        p = {k: "\n".join(v) for k, v in r["parts"].items()}
        rows.append((r["file"], r["line_no"], int(m.group(2)) if m else None, (m.group(3) or None) if m else None,
                     (m.group(4) or None) if m else None, m.group(5) if m else None, p.get("message", ""),
                     p.get("detail"), p.get("hint"), p.get("context"), p.get("statement")))
    return rows


def graphs(spark, path):
    g = defaultdict(lambda: defaultdict(set))
    for r in locks.graph_edges(spark, path).collect():
        g[r["sample_id"]][r["src"]].add(r["dst"])
    return g


def model_chains(g):
    out = set()
    for sid, adj in g.items():
        for s in adj:
            best, loops = {}, False
            stack = [(s, [s])]
            while stack:
                cur, p = stack.pop()
                if cur not in adj:
                    best[cur] = min(best.get(cur, 10**9), len(p) - 1)
                    continue
                for d in adj[cur]:
                    if d in p:
                        loops = True
                    else:
                        stack.append((d, p + [d]))
            out |= {(sid, s, root, depth) for root, depth in best.items()}
            if loops:
                out.add((sid, s, None, None))
    return out


def model_cycles(g):
    out = set()
    for sid, adj in g.items():
        for s in adj:
            stack = [(s, [s])]
            while stack:
                cur, p = stack.pop()
                for d in adj.get(cur, ()):
                    if d == s and len(p) >= 2:
                        out.add((sid, tuple(p)))
                    elif d > s and d not in p:
                        stack.append((d, p + [d]))
    return out


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_chains_and_cycles_match_search(spark, data_root, dataset):
    path = os.path.join(data_root, dataset)
    g = graphs(spark, path)
    got = {tuple(r) for r in locks.lock_wait_chains(spark, path).collect()}
    assert got == model_chains(g)
    cyc = {(r["sample_id"], tuple(r["cycle"])) for r in locks.lock_wait_cycles(spark, path).collect()}
    assert cyc == model_cycles(g)


def test_cycles_of_three_and_shared_nodes(spark):
    # Made-up wait-for graph: 1->2->3->1, 3->4->3, 5->1.
    e = spark.createDataFrame([(1, 1, 2), (1, 2, 3), (1, 3, 1), (1, 3, 4), (1, 4, 3), (1, 5, 1)],
                              "sample_id long, src int, dst int")
    from keelson.operators.graph import chains, simple_cycles
    cyc = {tuple(r["cycle"]) for r in simple_cycles(e, ["sample_id"]).collect()}
    assert cyc == {(1, 2, 3), (3, 4)}
    reached, looping = chains(e, ["sample_id"])
    assert reached.count() == 0
    assert {r["start"] for r in looping.collect()} == {1, 2, 3, 4, 5}


def test_chains_do_not_follow_every_path(spark):
    # Forty stages of two nodes, each linked to both of the next stage: 2 ** 39 paths, but only 80 nodes.
    edges = [(1, a, b) for n in range(0, 78, 2) for a in (n, n + 1) for b in (n + 2, n + 3)]
    reached, looping = chains(spark.createDataFrame(edges, "sample_id long, src int, dst int"), ["sample_id"])
    assert looping.count() == 0
    assert {tuple(r)[1:] for r in reached.collect()} == {(n, root, 39 - n // 2) for n in range(78) for root in (78, 79)}
