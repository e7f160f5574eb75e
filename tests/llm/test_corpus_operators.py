"""Operators that compare documents, against brute force on small rows."""

import re
from collections import Counter

import numpy as np
import pytest

from keelson.llm import decontaminate, linedup, neardup, replies, substrings
from keelson.llm.components import connected_components
from keelson.llm.cuckoo import CuckooFilter
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id is not None}


def shingle_sets(texts):
    found = {i: WORD.findall(t.lower() if t.isascii() else t) for i, t in texts.items()}
    return {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in found.items()}


def test_near_duplicates_match_brute_force(odd_docs, no_docs):
    sets = shingle_sets(texts_of(odd_docs))
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    rows = neardup.near_duplicates(odd_docs, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert len(rows) == len(sets)
    assert neardup.near_duplicates(no_docs).count() == 0
    kept = neardup.one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns and kept.where("doc_id = 0").count() == 1
    assert kept.where("doc_id is null").count() == 2


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 5), (7, 6)]
    found = dict(connected_components(spark.createDataFrame(edges, "u long, v long")).collect())
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)}


def test_common_lines_go_and_come_back(spark, odd_docs, no_docs):
    # Made-up lines; "Terms" stands in three documents.
    rows = [(i, f"own {i}\n Terms \n\nlast {i}") for i in range(3)] + [(3, "terms\n"), (4, None), (5, "own 0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cut = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in linedup.without_common_lines(docs, 3).collect()}
    assert cut == {0: ("own 0\n\nlast 0", 4, 1), 1: ("own 1\n\nlast 1", 4, 1), 2: ("own 2\n\nlast 2", 4, 1),
                   3: ("", 2, 1), 4: (None, 1, 0), 5: ("own 0", 1, 0)}

    def common(index):
        return linedup.common_lines(index, keys).count()

    keys = linedup.line_keys(docs)
    first = linedup.add_documents(None, linedup.line_keys(docs.where("doc_id < 2")), min_docs=3)
    full = linedup.add_documents(first, linedup.line_keys(docs.where("doc_id >= 2")))
    less = linedup.remove_documents(full, linedup.line_keys(docs.where("doc_id >= 2")))
    assert (common(first), common(full), common(less)) == (0, 1, 0)
    assert {tuple(r) for r in first.counts.collect()} == {tuple(r) for r in less.counts.collect()}
    out = linedup.without_common_lines(odd_docs)
    assert out.count() == odd_docs.count() and linedup.without_common_lines(no_docs).count() == 0


def test_cuckoo_filter_finds_what_it_holds():
    hashes = np.random.default_rng(1).integers(0, 1 << 64, 5000, np.uint64)
    filter_ = CuckooFilter(2500)
    filter_.insert(hashes[:2500])
    filter_ = CuckooFilter.load(filter_.dump())
    assert filter_.contains(hashes[:2500]).all() and filter_.contains(hashes[2500:]).mean() < 0.01
    filter_.delete(hashes[:1000])
    assert filter_.contains(hashes[1000:2500]).all() and filter_.contains(hashes[:1000]).mean() < 0.01


def test_repeated_passages_match_brute_force(odd_docs, no_docs):
    seen, expected = set(), {}
    for i, text in sorted(texts_of(odd_docs).items()):
        data = text.encode()
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for k, window in enumerate(own):
            if window in seen:
                gone[k:k + 50] = True
        seen.update(own)
        runs = int((gone & ~np.append(False, gone[:-1])[:len(gone)]).sum())
        expected[i] = (len(data), int(gone.sum()), runs, bytes(np.frombuffer(data, np.uint8)[~gone]))
    rows = substrings.remove_repeats(odd_docs).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == expected
    assert substrings.remove_repeats(no_docs).count() == 0


def test_passages_in_a_very_long_text(spark):
    """Made-up text of 17 MB with known passages at its start, across the ends of blocks and at its end."""
    letters = np.random.default_rng(4).integers(97, 123, 17 << 20, np.uint8)
    places = [0, substrings.BLOCK - 100, 2 * substrings.BLOCK - 30, len(letters) - 200]
    rows = [(i, letters[p:p + 200].tobytes().decode()) for i, p in enumerate(places)] + [(9, letters.tobytes().decode())]
    found = {r.doc_id: r for r in substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[9].n_bytes, found[9].n_removed, found[9].n_spans) == (len(letters), 800, 4)
    assert all(found[i].n_removed == 0 for i in range(4))


def test_common_phrases_are_spread_over_tasks(spark, odd_docs, no_docs, monkeypatch):
    """Made-up documents that share a phrase in different surroundings; results do not depend on how windows travel."""
    import pyarrow as pa

    texts = [f"{prose(100 + i, 30)} this phrase stands in every one of the texts {prose(900 + i, 30)}" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    frequent = substrings.frequent_anchors(docs, 200, 1)
    assert len(frequent) and not len(substrings.frequent_anchors(docs))
    rows = pa.RecordBatch.from_pydict({"doc_id": list(range(300)), "text": texts})

    def most(known):
        keys = [k for n in range(substrings.PASSES) for b in substrings._around(n, known)(iter([rows])) for k in b.column("key").to_pylist()]
        return max(Counter(keys).values())

    assert most(frequent[:0]) > 200 and most(frequent) < 200
    every = substrings.frequent_anchors(odd_docs.where("doc_id is not null and text is not null"), 0, 1)
    monkeypatch.setattr(substrings, "frequent_anchors", lambda docs: every)
    test_repeated_passages_match_brute_force(odd_docs, no_docs)


def test_benchmark_items_are_found_with_small_changes(spark, odd_docs, no_docs):
    item, other = prose(7, 60), prose(8, 30)
    words = item.split()
    rows = [(0, f"{prose(9, 80)} {item} {prose(10, 50)}"), (1, f"{prose(11, 80)}\n{' '.join([*words[:30], 'new', *words[31:]])}"),
            (2, prose(12, 300)), (3, " ".join(words[:30])), (4, None), (5, other.upper()), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, item), (3, other), (4, None), (5, "")], "item_id long, text string")
    found = decontaminate.benchmark_matches(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 1), (5, 3)}
    assert max(r.similarity for r in found if r.doc_id == 0) == 1
    assert {r.doc_id for r in decontaminate.without_benchmark(docs, items).collect()} == {2, 3, 4, None}
    assert decontaminate.benchmark_matches(no_docs, items).count() == 0
    assert decontaminate.benchmark_matches(docs, items.where("false")).count() == 0


# Made-up mail for the test.
MAIL = [(1, 0, "user", "Where is the key?\nI need it."), (1, 1, "assistant", "> Where is the key?\n> I need it.\nUnder the mat."),
        (1, 2, "user", "On Monday they wrote:\n> > I need it.\n> Under the mat.\nThanks!"), (1, 3, "user", "Another matter."),
        (1, 3, "user", "Another matter."), (1, 4, None, None), (None, 1, "user", "lost"), (2, 0, "user", "> Under the mat.\nNot here.")]


def test_replies_are_linked_ordered_and_free_of_quotes(spark):
    found = replies.reply_order(spark.createDataFrame(MAIL, "conv_id long, turn long, role string, text string"))
    rows = [(r.conv_id, r.thread, r.depth, r.turn, r.parent, r.text) for r in found.collect()]
    assert rows == [(1, 0, 0, 0, None, "Where is the key?\nI need it."), (1, 0, 1, 1, 0, "Under the mat."),
                    (1, 0, 2, 2, 1, "Thanks!"), (1, 3, 0, 3, None, "Another matter."), (1, 4, 0, 4, None, ""),
                    (2, 0, 0, 0, None, "Not here.")]


@pytest.mark.parametrize("length", [1, 2, 37])
def test_depth_of_long_reply_chains(spark, length):
    chain = spark.createDataFrame([(1, i, i - 1 if i else None) for i in range(length)], "conv_id long, turn long, parent long")
    assert {(r.turn, r.thread, r.depth) for r in replies.thread_depths(chain).collect()} == {(i, 0, i) for i in range(length)}


def test_anchors_do_not_depend_on_the_pieces(monkeypatch):
    data = np.random.default_rng(1).integers(97, 101, 5000).astype(np.uint8)
    offsets = np.array([0, 30, 2000, 2000, 5000])
    whole = substrings.anchors(data, offsets)
    monkeypatch.setattr(substrings, "CACHED", 64)
    assert all(np.array_equal(a, b) for a, b in zip(whole, substrings.anchors(data, offsets)))
