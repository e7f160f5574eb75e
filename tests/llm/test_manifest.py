"""The dataset manifest against a tree built in plain Python."""

import hashlib
import zlib

import pytest

from keelson.llm import manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes):
    """The root, and for each leaf its siblings with their side."""
    ways = [[] for _ in nodes]
    groups = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for k, members in enumerate(groups):
            beside = k ^ 1
            if beside < len(nodes):
                for i in members:
                    ways[i].append((beside < k, nodes[beside]))
            else:
                for i in members:
                    ways[i].append(None)
        nodes = [digest(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
        groups = [sum(groups[k:k + 2], []) for k in range(0, len(groups), 2)]
    return nodes[0], ways


def expected(rows):
    by_lang = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: climb([leaf(r) for r in by_lang[lang]]) for lang in langs}
    root, tops = climb([trees[lang][0] for lang in langs])
    out = []
    for lang, top in zip(langs, tops):
        for row, way in zip(by_lang[lang], trees[lang][1]):
            node = changed = row
            if row[0] is not None and row[3] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0:
                changed = (*row[:3], row[3] + 1, row[4])
            node = leaf(changed)
            for step in way + top:
                node = digest(node) if step is None else digest(step[1], node) if step[0] else digest(node, step[1])
            proof = digest(*[step[1] for step in way + top if step])
            out.append((row[0], leaf(row), trees[lang][0], root, proof, node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_matches_a_plain_tree(spark, tmp_path, levels):
    # Made-up rows: nulls, empty texts, a repeated row, a lone language, and a language named like the mark of null.
    rows = [(i, f"s{i % 3}" if i % 5 else None, ["en", "de", None, ""][i % 4 if i % 9 else 0], i if i % 4 else None,
             "é" * i if i % 6 else None) for i in range(75)]
    rows += [rows[3], (None, None, None, None, None), (500, "s", "-", 2**31 - 1, ""), (-7, "", "Ω", 1, "x" * 300_000)]
    schema = "doc_id long, source string, lang string, n_chars int, text string, tree string, position int"
    spark.createDataFrame([(*r, "t", 1) for r in rows], schema).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in manifest.document_manifest(spark, str(tmp_path), levels).collect()]
    assert sorted(got, key=str) == expected(rows)


@pytest.mark.parametrize("count", [0, 1, 2])
def test_small_manifests(spark, tmp_path, count):
    rows = [(i, "s", "en", 1, "t") for i in range(count)]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in manifest.document_manifest(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == (expected(rows) if rows else [])


def test_a_version_adds_its_path_only(spark):
    leaves = spark.createDataFrame([(i, "a", digest(str(i)), digest("new") if i == 5 else None) for i in range(11)],
                                   "id long, tree string, digest string, changed string")
    proofs = manifest.manifest(leaves)
    added = {(r.level, r.digest) for r in manifest.version_nodes(proofs).collect()}
    assert sorted(level for level, _ in added) == [0, 1, 2, 3, 4]
    changed = manifest.manifest(leaves.withColumn("digest", manifest.F.coalesce("changed", "digest")))
    assert (4, changed.first().root) in added
