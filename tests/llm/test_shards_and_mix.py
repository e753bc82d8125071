import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mcqspark.llm import sharding, source_mix


def test_shards_are_contiguous_balanced_and_gapless(spark):
    rows = [(k * 37 % 1000, "x" * (k * k % 500)) for k in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(sharding.assign_shards(docs, 8).collect(), key=lambda r: r.doc_id)
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    texts, sizes, slots = dict(rows), defaultdict(int), defaultdict(list)
    for r in got:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id].encode()))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(s == list(range(len(s))) for s in slots.values())
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1000


def test_shards_of_odd_documents(documents, no_documents):
    placed = sharding.assign_shards(documents, 3).collect()
    assert len(placed) == documents.count()
    whole = sharding.with_shard(documents, 3)
    assert sorted(whole.columns) == sorted(documents.columns)
    same = {(r.doc_id, r.text_crc32, r.shard) for r in placed}
    assert {tuple(r) for r in whole.select("doc_id", sharding.text_crc32(), "shard").collect()} == same
    assert whole.count() == documents.count()
    assert sharding.assign_shards(no_documents).count() == sharding.with_shard(no_documents).count() == 0


def water_level(sizes, weights, share, most):
    """Targets by giving out what is left over until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, free, left = {}, set(order), share * sum(sizes.values())
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit > most * sizes[s]}
        for s in full or free:
            target[s] = min(most * sizes[s], weight[s] * unit)
        left -= sum(target[s] for s in full)
        free = free - full if full else set()
    return target


@pytest.mark.parametrize("share,most", [(1.5, 2), (0.5, 1), (2.0, 2)])
def test_mix_meets_targets(spark, share, most):
    rows = [(k, "w " * (k % 17 + 1), f"s{k % 7 if k % 3 else 0}" if k % 50 else None) for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mix.mix_sizes(docs, (3, 1, 2), share, most).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken % r.size == 0 and r.taken <= most * r.size
    assert len(got) == 4000 and all(r.source_size == sizes[r.source] for r in got)
    assert target == pytest.approx(water_level(sizes, (3, 1, 2), share, most))
    assert all(abs(taken[s] - target[s]) <= 17 for s in sizes)
    again = source_mix.mix_sizes(docs.repartition(5), (3, 1, 2), share, most).collect()
    assert sorted(again) == sorted(got)


def test_mix_of_odd_documents(documents, no_documents):
    assert source_mix.mix_sizes(documents).count() == documents.count()
    mixed = source_mix.mix_documents(documents, share=0.8, max_epochs=1)
    assert mixed.columns == documents.columns
    assert mixed.exceptAll(documents).count() == 0
    assert mixed.where(F.coalesce(F.trim("text"), F.lit("")) == "").count() >= 3
    assert source_mix.mix_documents(documents, share=2.0, max_epochs=2).count() >= 2 * documents.where("text > ' '").count() - 2
    assert source_mix.mix_sizes(no_documents).count() == source_mix.mix_documents(no_documents).count() == 0
