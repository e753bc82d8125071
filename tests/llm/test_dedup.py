import os
import random

import pytest

from mcqspark.llm.components import connected_components
from mcqspark.llm.near_dedup import drop_near_duplicates, near_duplicates
from tests.llm.conftest import sentence
from tests.llm.test_arrays import shingles


def groups(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def brute_force(rows, width, percent):
    sets = {i: shingles(t, width) for i, t in rows}
    ids = sorted(i for i in sets if sets[i])
    return groups([(a, b) for a in ids for b in ids
                   if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])], sets)


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(4)
    edges = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(30)] + [(7, 7), (None, 3), (200, 201)] * 2
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b").collect()}
    real = [e for e in edges if None not in e and e[0] != e[1]]
    assert got == groups(real, {n for e in real for n in e})
    assert connected_components(spark.createDataFrame([], "a string, b string"), "a", "b").count() == 0


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_edited_copies_against_all_pairs(spark, width, percent):
    rng = random.Random(width)
    rows = []
    for k in range(160):  # made up: families of texts with a few words changed
        words = sentence(k % 12, 90).split()
        for _ in range(rng.randrange(7)):
            words[rng.randrange(len(words))] = rng.choice(["xx", "yy", "zz"])
        rows.append((k, " ".join(words)))
    rows += [(500, "two words"), (501, "TWO  words"), (502, ""), (503, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width, percent).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_force(rows, width, percent)
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(shingles(dict(rows)[r.doc_id], width))
               for r in got)


def test_given_documents_against_all_pairs(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "text")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, 3, 85).collect()}
    assert got == brute_force([tuple(r) for r in docs.collect()], 3, 85)


def test_copies_among_texts_of_shared_passages(spark):
    rng = random.Random(9)
    pool = [[f"a{k}", f"b{k}"] for k in range(150)]  # made up: any two texts share about half of their passages
    texts = [[rng.choice(p) for p in pool] for _ in range(4000)]
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)]
    rows += [(5000 + k, " ".join(texts[3000 + k][:-8])) for k in range(200)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1, 80).collect()
    found = {r.doc_id: r.component_id for r in got}
    assert found == {k: k - 2000 if k >= 5000 else k for k, _ in rows}


def test_rows_of_one_id_are_judged_by_their_own_text(spark):
    x, b, c = (sentence(k, 60) for k in range(3))
    rows = [(1, x), (5, x), (5, b), (7, c), (7, c + " end"), (8, b + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = sorted(tuple(r) for r in drop_near_duplicates(docs).collect())
    assert left[:2] == [(1, x), (5, b)] and len(left) == 3 and left[2] in rows[3:5]


def test_odd_documents(documents, no_documents):
    rows = near_duplicates(documents).collect()
    assert len(rows) == documents.count()
    found = {(r.doc_id, r.component_id, r.kept) for r in rows}
    assert {(0, 0, True), (25, 0, False), (26, 0, False), (20, 20, True), (21, 21, True), (None, None, True)} <= found
    left = drop_near_duplicates(documents)
    assert left.columns == documents.columns
    ids = [r.doc_id for r in left.collect()]
    assert 0 in ids and 25 not in ids and 26 not in ids and ids.count(None) == 2
    assert near_duplicates(no_documents).count() == 0
    assert drop_near_duplicates(no_documents).count() == 0


def test_rows_without_an_id_stay_and_repeats_leave_the_same_row(spark):
    x, y = sentence(1, 40), sentence(2, 40)
    rows = [(None, x, 1), (None, x, 2), (7, y, 3), (7, y, 4), (7, y, 5)]
    left = {tuple(tuple(r) for r in sorted(drop_near_duplicates(spark.createDataFrame(order, "doc_id long, text string, n int"))
                                           .collect(), key=repr)) for order in (rows, rows[::-1])}
    assert len(left) == 1
    assert [r[0] for r in left.pop()].count(None) == 2
