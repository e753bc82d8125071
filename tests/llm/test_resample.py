import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mcqspark.llm import resample

TARGET = ["made up Target text about dragons", None, "dragons eat text"]


def features(text):
    """All runs of one and two words, plainly."""
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])], len(words)


def bucket(feature):
    return zlib.crc32(feature.encode()) % 10_000


def expected(rows):
    """(doc_id, n_features, weight, score, rank) of every row, one at a time."""
    s, t = (Counter(bucket(f) for text in texts for f in features(text)[0])
            for texts in ([r.text for r in rows], TARGET))
    out = []
    for r in rows:
        found, words = features(r.text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
                 for b in map(bucket, found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()[:8], 16)
        out.append([r.doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words])
    able = sorted((r for r in out if r[4] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    ranks = {id(r): k for k, r in enumerate(able[:25 * len(able) // 100], 1)}
    return [(*r[:4], ranks.get(id(r))) for r in out]


def by_text(rows):
    return sorted(map(str, rows))


def test_scores_and_ranks_equal_a_plain_version(spark, documents):
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    drawn = resample.draw(resample.score_documents(documents, target))
    got = drawn.select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert by_text(tuple(r) for r in got) == by_text(expected(documents.collect()))
    taken = resample.draw_documents(documents, target)
    assert taken.columns == documents.columns and taken.count() == sum(r.rank is not None for r in got) > 0


def test_empty_tables(no_documents, documents):
    assert resample.draw(resample.score_documents(no_documents, no_documents)).count() == 0
    assert resample.draw(resample.score_documents(documents, no_documents)).where("rank = 1").count() == 1


def test_runs_get_their_checksums_whatever_their_length():
    rng = random.Random(2)
    texts = [" ".join(rng.choice("abé") * rng.choice([1, 2, 40, 255, 256, 70_000]) for _ in range(6)) for _ in range(9)]
    buckets, owners, words = resample.run_buckets(pa.array([*texts, None, "!"]), 2, 10_000)
    assert words.tolist() == [6] * 9 + [0, 0]
    for k, text in enumerate(texts):
        assert sorted(buckets[owners == k].tolist()) == sorted(bucket(f) for f in features(text)[0])
    with np.errstate(all="raise"):
        assert len(resample.run_buckets(pa.array([], pa.string()), 2, 10)[0]) == 0


@pytest.mark.parametrize("kind", ["distinct", "few", "equal"])
def test_the_nth_key_is_exact(spark, kind):
    rng = random.Random(kind)
    top = {"distinct": 10**9, "few": 3, "equal": 0}[kind]
    keys = [(rng.randint(-top, top), rng.choice([None, *range(5)])) for _ in range(500)]
    table = spark.createDataFrame(keys, "below long, doc_id long").repartition(7).select(F.struct("below", "doc_id").alias("key"))
    ordered = sorted(keys, key=lambda k: (k[0], -1 if k[1] is None else k[1]))
    for n in (1, 250, 500):
        assert resample.nth_key(table, n) == ordered[n - 1]
