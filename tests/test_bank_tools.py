import os
import random
from datetime import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from mcqspark.functions.phrases import replace_phrases
from mcqspark.functions.text import WHITESPACE
from mcqspark.operators.packing import pack_examples, plan_packs
from mcqspark.plans import datasets


def longest_first(text, phrases):
    """Replace phrases by looking at every position, plainly."""
    out, k = "", 0
    while k < len(text):
        best = max((p for p in phrases if text.startswith(p, k)), key=len, default=None)
        out += phrases[best] if best else text[k]
        k += len(best or "x")
    return out


def test_phrases_are_replaced_longest_first(spark):
    rng = random.Random(6)
    letters = "ab網.*\n]^\U0001f642"
    phrases = {"".join(rng.choices(letters, k=rng.randint(1, 4))): rng.choice(["", "a", "網b"]) for _ in range(40)}
    texts = ["".join(rng.choices(letters + "cd ", k=rng.randint(0, 40))) for _ in range(400)]
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "t string").select("t", replace_phrases("t", phrases).alias("r")).collect()
    assert all(r.r == (None if r.t is None else longest_first(r.t, phrases)) for r in rows)


@pytest.mark.parametrize("seed", range(4))
def test_packs_hold_every_example_once(seed):
    rng = random.Random(seed)
    counts = {rng.randint(0, 100): rng.randint(1, 50) for _ in range(30)}
    used, packs = {n: [] for n in counts}, {}
    for length, first, last, each, pack in plan_packs(counts, 100):
        for rank in range(first, last + 1):
            used[length].append(rank)
            packs.setdefault(pack + (rank - first) // each, []).append(length)
    assert used == {n: list(range(c)) for n, c in counts.items()}
    assert sorted(packs) == list(range(len(packs))) and all(sum(p) <= 100 for p in packs.values())


def test_examples_are_packed_whole(spark, sf_small):
    examples = {r.row_id: r for r in datasets.tokenize_examples(spark, sf_small).collect()}
    packs = datasets.packed_examples(spark, sf_small).collect()
    assert sorted(k for p in packs for k in p.row_ids) == sorted(examples)
    for p in packs:
        assert p.input_ids == [t for k in p.row_ids for t in examples[k].input_ids] and len(p.input_ids) <= 1024
        assert p.labels == [t for k in p.row_ids for t in examples[k].labels]
        assert p.lengths == [len(examples[k].input_ids) for k in p.row_ids]
    assert sum(p.fill for p in packs) / len(packs) > 0.9
    with pytest.raises(ValueError):
        pack_examples(spark.createDataFrame([(1, [1, 2], [1, 2])], "row_id long, input_ids array<int>, labels array<int>"), 1)


def near_truth(rows, table):
    """Whether the growth report agrees with exact counts over the rows loaded until each day."""
    total = 0
    for r in rows:
        until = table.filter(pc.less_equal(table["ingested_at"], datetime(r.day.year, r.day.month, r.day.day, 23, 59, 59, 999999)))
        questions = len({q.strip(WHITESPACE) for q in until["question"].to_pylist() if q is not None})
        values = [q for q in until["quality"].to_pylist() if q is not None]
        total += r.n_rows
        assert r.cum_rows == until.num_rows == total and abs(r.cum_questions - questions) <= 0.05 * questions
        assert (r.cum_quality is None) == (not values)
        if values:
            assert sum(v <= r.cum_quality for v in values) >= 0.47 * len(values) <= sum(v >= r.cum_quality for v in values)
