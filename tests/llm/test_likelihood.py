"""The language model against counts and probabilities in plain Python, and against its baseline on unseen texts."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keelson.llm import lm

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")] + [None]


def test_baseline_and_counts_match_plain_python(odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    held_out = {i for i, _ in rows if i is not None and i % 5 == 1}
    seen = Counter(w for i, t in rows if i not in held_out for w in tokens(t))
    n, kinds = sum(seen.values()), len(seen)
    want = sorted((i is None, i or 0, i in held_out, len(tokens(t)), sum(w in seen for w in tokens(t)), n,
                   round(sum(math.log10((seen[w] + 0.5) / (n + 0.5 * (kinds + 1))) for w in tokens(t)), 6)) for i, t in rows)
    got = lm.document_scores(odd_docs, F.col("doc_id") % 5 == 1).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
                  for r in got) == want
    assert all(-math.inf < r.score < 0 for r in got)


def test_empty_tables_and_nothing_to_learn_from(spark, no_docs):
    assert lm.document_scores(no_docs, F.lit(False)).count() == 0
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    rows = lm.document_scores(docs, F.lit(True)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows} == {(1, 3, 0, 0), (2, 1, 0, 0)}
    assert all(-math.inf < r.score < 0 for r in rows)


def test_grams_count_each_string_once():
    texts = ["a b a b", "", "b a", "é日 b", None]
    group = lm.read_group(pa.array(texts))
    count = lm.gram_counts(group, np.ones(len(texts), bool))
    seen = [["<", *tokens(t)] for t in texts]
    pairs, single = Counter(p for t in seen for p in zip(t, t[1:])), Counter(w for t in seen for w in t)
    flat = [w for t in seen for w in t]
    for place, w in enumerate(flat):
        assert count[group.tokens[0, place]] == single[w]
        if w != "<":
            assert count[group.tokens[1, place]] == pairs[flat[place - 1], w]
    assert count[group.every[0]] == len(flat) - len(seen)
    # Characters: every distinct word of a text counts once.
    spelled = Counter(w[:k] for t in texts for w in set(tokens(t)) - {None} for k in range(1, len(w) + 1))
    names = {w for t in texts for w in tokens(t)} - {None}
    starts = {count[group.letters[3, f + 1]] for f, size in zip(group.names.first, group.names.sizes) if size > 2}
    assert starts == {spelled[w[0]] for w in names}


def test_spelling_is_a_distribution_over_single_characters():
    """After any context the seen characters and an equal share for each other one add up to one."""
    group = lm.read_group(pa.array(["aab abb ba", "日本 日a"]))
    totals = lm.gram_counts(group, np.ones(2, bool))
    weights = np.random.default_rng(1).dirichlet(np.ones(5), lm.BUCKETS)
    parts, bucket = lm.spelling(group, totals)
    chance = lm.mixed(parts, bucket, weights)
    after = {}
    symbols = group.names.symbols
    for place in np.flatnonzero(symbols != lm.START):
        start = group.names.first[group.names.owner[place]]
        after.setdefault(tuple(symbols[max(start, place - 3):place].tolist()), {})[int(symbols[place])] = (chance[place], weights[bucket[place]][-1])
    context = (int(lm.START), ord("a") + 3)
    assert len(after[context]) == 2  # "aa" and "ab"
    for found in after.values():
        total = sum(p for p, _ in found.values())
        assert total <= 1 + 1e-9
    own = [p - w / lm.CHARACTERS for p, w in after[context].values()]
    assert sum(own) < 1 and all(p > 0.01 for p in own)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_unseen_texts_are_likelier_than_by_the_baseline(spark, data_root, scale):
    scores = lm.document_likelihood(spark, f"{data_root}/{scale}").where("held_out")
    base, score = scores.agg(F.sum("base_score") / F.sum("n_tokens"), F.sum("score") / F.sum("n_tokens")).first()
    assert score > base + 0.1


def test_what_the_corpus_holds_twice_stands_out(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").where("length(text) > 300")
    fresh = docs.where("doc_id % 10 = 3").withColumn("doc_id", F.col("doc_id") + 10**6)  # unseen, or seen once more
    scores = lm.document_scores(docs.where("doc_id % 20 <> 3").union(fresh), F.col("doc_id") >= 10**6).where("held_out")
    seen = scores.groupBy((F.col("doc_id") % 20 != 3).alias("seen")).agg(F.median(F.col("score") / F.col("n_tokens")))
    by = dict(map(tuple, seen.collect()))
    assert by[True] > by[False] + 1
