"""Manifest, shards and clusters against plain Python versions. All rows are made up for the tests."""

from hashlib import sha256
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import centroids, jobs, merkle, shards

DOCS = "doc_id long, text string, lang string, source string, n_chars long, proof int"


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes):
    """Root of [digest, ...] and the siblings' text of every leaf, level by level."""
    members, proofs, digests = [[i] for i in range(len(nodes))], [""] * len(nodes), list(nodes)
    while len(digests) > 1:
        pairs = [(digests[i:i + 2], members[i:i + 2]) for i in range(0, len(digests), 2)]
        for found, groups in pairs:
            for at, group in enumerate(groups):
                for leaf in group:
                    proofs[leaf] += "".join(d for k, d in enumerate(found) if k != at)
        digests, members = [_digest(*p[0]) for p in pairs], [sum(p[1], []) for p in pairs]
    return digests[0], proofs


def _brute_manifest(rows):
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees, out = {}, {}
    for lang in langs:
        mine = sorted((r for r in rows if r["lang"] == lang), key=lambda r: r["doc_id"])
        leaves = [_leaf(r["doc_id"], r["source"], r["lang"], r["n_chars"], r["text"]) for r in mine]
        trees[lang] = (mine, leaves, *_tree(leaves))
    root, above = _tree([trees[lang][2] for lang in langs])
    for lang, more in zip(langs, above):
        for row, leaf, proof in zip(trees[lang][0], trees[lang][1], trees[lang][3]):
            out[row["doc_id"]] = (leaf, trees[lang][2], root, _digest(proof + more))
    return out


def _documents(spark, folder, rows):
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    docs.write.parquet(f"{folder}/documents.parquet")
    return [r.asDict() for r in docs.collect()]


def test_manifest_equals_a_plain_tree(spark, tmp_path):
    rows = [(i * 3, f"text é {i}" * (i % 4), lang, None if i % 5 == 0 else "web", None if i % 6 == 0 else i, 0)
            for i, lang in enumerate([None] + ["en"] * 38 + ["de"] * 17 + ["Ж", "fr", "fr", "é"])]
    made = _documents(spark, tmp_path, rows + [(1000, None, "en", "a:b", 3, 0)])
    got = {r.doc_id: r for r in jobs.dataset_manifest(spark, str(tmp_path)).collect()}
    want = _brute_manifest(made)
    assert {k: (r.leaf, r.subroot, r.root, r.proof_sha256) for k, r in got.items()} == want
    for row in made:
        changed = crc32(str(row["doc_id"]).encode()) % 7 == 0 and row["n_chars"] is not None
        r = got[row["doc_id"]]
        assert r.verified == (not changed) == (r.folded_root == r.root)


@pytest.mark.parametrize("height", [1, 3])
def test_blocks_make_no_difference(spark, height):
    docs = spark.createDataFrame([(i, str(i), f"l{i % 11 // 4 * i % 13}", "s", 0, 0) for i in range(180)], DOCS)
    small = merkle.prove_rows(docs, ["doc_id", "text"], height=height)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, merkle.prove_rows(docs, ["doc_id", "text"]).collect()))


def test_manifest_of_one_row_and_none(spark, tmp_path):
    _documents(spark, tmp_path / "one", [(7, "only", "en", "s", 4, 0)])
    row = jobs.dataset_manifest(spark, str(tmp_path / "one")).first()
    assert row.leaf == row.subroot == row.root == _leaf(7, "s", "en", 4, "only") and row.proof_sha256 == _digest("")
    _documents(spark, tmp_path / "none", [])
    assert jobs.dataset_manifest(spark, str(tmp_path / "none")).count() == 0


def test_manifest_of_repeated_rows(spark):
    rows = [(1, "a", "en", "s", 1, 0)] * 3 + [(None, "b", None, None, None, 0)]
    proved = merkle.prove_rows(spark.createDataFrame(rows, DOCS), ["doc_id", "text"])
    assert proved.count() == 4
    assert proved.where(merkle.fold(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 4


def test_shards_equal_plain_prefix_sums(spark, tmp_path):
    random = Random(1)
    rows = [(i * 2, random.choice([None, "", "é" * random.randrange(90), "word " * random.randrange(300)]), "en", "s", 0, 0)
            for i in range(700)] + [(5001, "x" * 20_000, "en", "s", 0, 0), (None, "no id", "en", "s", 0, 0)]
    _documents(spark, tmp_path, rows)
    got = {r.doc_id: r for r in jobs.balanced_shards(spark, str(tmp_path)).collect()}
    sizes = {r[0]: len((r[1] or "").encode()) + 1 for r in rows}
    total, before, slots = sum(sizes.values()), 0, {}
    for doc in sorted(sizes, key=lambda d: -1 if d is None else d):
        shard = (2 * before + sizes[doc]) * 16 // (2 * total)
        text = next(r[1] for r in rows if r[0] == doc) or ""
        assert tuple(got[doc]) == (doc, sizes[doc], crc32(text.encode()), "bytes", shard, slots.get(shard, 0), None)
        slots[shard] = slots.get(shard, 0) + 1
        before += sizes[doc]


def test_shards_of_repeated_rows_and_none(spark):
    docs = spark.createDataFrame([(1, "same")] * 40, "doc_id long, text string")
    got = shards.assign_shards(docs, 4).groupBy("shard").agg(F.count("slot").alias("n"), F.max("slot").alias("last")).collect()
    assert sorted(map(tuple, got)) == [(s, 10, 9) for s in range(4)]
    assert shards.assign_shards(docs.limit(0), 4).count() == 0


def test_written_shards_hold_every_row(spark, tmp_path):
    docs = spark.createDataFrame([(i, "t" * (i % 50), "x") for i in range(300)], "doc_id long, text string, shard string")
    shards.write_shards(docs, str(tmp_path / "out"), 5, rows_per_file=40)
    back = spark.read.parquet(str(tmp_path / "out"))
    want = {r.doc_id: r.shard for r in shards.assign_shards(docs, 5).collect()}
    assert {r.doc_id: r.shard for r in back.collect()} == want and back.count() == 300


def _brute_clusters(rows, k=8):
    kept = {i: [int(np.floor(1024 * float(x))) for x in v] for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)}
    middle = [kept[i] for i in sorted(kept, key=lambda i: sha256(f"3:{i}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(middle))
    for _ in range(10):
        near = {i: nearest(v)[1] for i, v in kept.items()}
        for c in range(len(middle)):
            mine = [kept[i] for i in kept if near[i] == c]
            if mine:
                middle[c] = [sum(x) // len(mine) for x in zip(*mine)]
    found = {i: nearest(v) for i, v in kept.items()}
    return {i: (c, d, sum(x for x, y in found.values() if y == c), sum(x for x, _ in found.values()),
                sha256(",".join(map(str, middle[c])).encode()).hexdigest()) for i, (d, c) in found.items()}


@pytest.mark.parametrize("spread", [0.2, 60_000.0])
def test_clusters_equal_plain_k_means(spark, tmp_path, spread):
    random = Random(2)
    rows = [(i, [random.gauss(i % 5, 1) * spread / 9 for _ in range(64)]) for i in range(150)]
    rows += [(200 + i, rows[3][1]) for i in range(40)] + [(300, None), (301, [0.0] * 64), (302, [1.0] * 63), (303, [None] * 64),
             (304, [float("nan")] * 64), (305, [float("inf")] + [0.0] * 63), (306, [])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r.vec_id: tuple(r)[1:] for r in jobs.embedding_clusters(spark, str(tmp_path)).collect()}
    assert got == _brute_clusters(rows)


def test_clusters_of_few_vectors_and_none(spark):
    rows = spark.createDataFrame([(1, [1.0] * 64), (2, [1.0] * 64)], "vec_id long, embedding array<float>")
    assert [tuple(r)[:5] for r in centroids.cluster_vectors(rows).orderBy("vec_id").collect()] == [(1, 0, 0, 0, 0), (2, 0, 0, 0, 0)]
    assert centroids.cluster_vectors(rows.limit(0)).count() == 0


def test_transform_keeps_distances():
    rows = np.random.default_rng(3).integers(-999, 999, (6, 64))
    there = centroids.transform(rows)
    assert ((there[0] - there[1]) ** 2).sum() == 64 * ((rows[0] - rows[1]) ** 2).sum()
    assert (there[:, 0] == rows.sum(1)).all() and (there[:, -1] == (rows * np.resize([1, -1], 64)).sum(1)).all()
