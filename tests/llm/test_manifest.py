from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from mcqspark.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(level):
    """All levels over a list of digests, plainly."""
    levels = [level]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][k:k + 3]) for k in range(0, len(levels[-1]), 3)])
    return levels


def passed(levels, k):
    found = []
    for level in levels[:-1]:
        run = level[k // 3 * 3:k // 3 * 3 + 3]
        found += run[:k % 3] + run[k % 3 + 1:]
        k //= 3
    return found


def rows_of(sizes):
    """Made-up rows: (source, doc_id, leaf), some of them repeated."""
    return [(source, k // 2 if k < 6 else k, h(str(source), str(k // 2 if k < 6 else k))) for source, n in sizes.items() for k in range(n)]


@pytest.mark.parametrize("levels", [1, 2, 6])
@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 28, None: 9, "": 10, "é": 1, "b": 2}, dict.fromkeys("abcdefghijk", 3)], ids=len)
def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, levels, sizes):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "SEGMENT", 3 ** levels)
    rows = rows_of(sizes)
    built = manifest.build_manifest(spark.createDataFrame(rows, "source string, doc_id long, leaf string").repartition(5))
    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for source, _, leaf in sorted((r for r in rows if r[0] == s), key=lambda r: r[1:])]) for s in sources}
    top = tree([trees[s][-1][0] for s in sources])
    assert built.root == top[-1][0]
    expected = sorted((str(s), leaf, trees[s][-1][0], "".join(passed(trees[s], k) + passed(top, sources.index(s))))
                      for s in sources for k, leaf in enumerate(trees[s][0]))
    found = manifest.find_proofs(built).select("source", "leaf", "subroot", manifest.siblings(F.col("path")).alias("proof"),
                                               manifest.fold(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert sorted((str(r.source), r.leaf, r.subroot, r.proof) for r in found) == expected
    assert {r.folded for r in found} == {built.root}


def test_some_leaves_can_be_asked_for(spark):
    built = manifest.build_manifest(spark.createDataFrame(rows_of({"a": 20, "b": 5}), "source string, doc_id long, leaf string"))
    found = manifest.find_proofs(built, built.leaves.where("source = 'b' and doc_id = 2")).select(manifest.fold(F.lit("x"), F.col("path"))).collect()
    assert len(found) == 1 and found[0][0] != built.root


def test_digests_cover_every_value(documents):
    columns = [F.col(c) for c in ("doc_id", "source", "text")]
    for r in documents.withColumn("digest", manifest.row_digest(columns)).collect():
        values = [None if v is None else str(v) for v in (r.doc_id, r.source, r.text)]
        assert r.digest == h(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def test_empty_table(no_documents):
    built = manifest.build_manifest(no_documents.select("source", "doc_id", F.lit("").alias("leaf")))
    assert built.root is None and manifest.find_proofs(built).count() == 0
