import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from mcqspark.operators import evaluate, judging
from mcqspark.plans import judging as jobs
from mcqspark.sources.tables import read_table


def predictions(spark, folder):
    return [tuple(r) for r in evaluation_rows(spark, folder)]


def evaluation_rows(spark, folder):
    return evaluate.run_predictions(read_table(spark, folder, "replies")).select("run_id", "item_id", "predicted").collect()


def plain_consensus(votes, runs, rounds):
    """Belief in each letter per item, in plain loops. ``votes``: item -> {run: letter}."""
    belief = {i: {t: sum(m == t for m in v.values()) / len(v) for t in "ABCD"} for i, v in votes.items()}
    for _ in range(rounds):
        prior = {t: sum(b[t] for b in belief.values()) / len(belief) for t in "ABCD"}
        cast = {(r, t, m): 0.0 for r in runs for t in "ABCD" for m in "ABCD"}
        for i, v in votes.items():
            for r, m in v.items():
                for t in "ABCD":
                    cast[r, t, m] += belief[i][t]
        chance = {k: (1 + n) / (4 + sum(cast[k[0], k[1], m] for m in "ABCD")) for k, n in cast.items()}
        for i, v in votes.items():
            odds = {t: prior[t] * math.prod(chance[r, t, m] for r, m in v.items()) for t in "ABCD"}
            belief[i] = {t: o / sum(odds.values()) for t, o in odds.items()}
    return belief


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_consensus_equals_a_plain_version(spark, request, tmp_folder, folder):
    folder = request.getfixturevalue(folder)
    items = {r.item_id for r in read_table(spark, folder, "test_items").collect()}
    votes = defaultdict(dict)
    for run, item, letter in predictions(spark, folder):
        if letter and item in items:
            votes[item][run] = letter
    belief = plain_consensus(votes, {r for v in votes.values() for r in v}, 100)
    out = os.path.join(tmp_folder, "out")
    rows = {r.item_id: r for r in jobs.consensus_submission(spark, folder, out=out).collect()}
    assert rows.keys() == items
    for item, r in rows.items():
        if item not in votes:
            assert (r.answer, r.belief, r.n_votes) == ("A", None, 0)
            continue
        top = max(belief[item].values())
        assert r.answer == min(t for t, b in belief[item].items() if b >= top - 1e-9)
        assert math.isclose(r.belief, belief[item][r.answer], rel_tol=1e-7) and r.n_votes == len(votes[item])
    lines = spark.read.text(f"{out}/submission").collect()
    assert lines[0][0] == "ID,answer" and len(lines) == len(items) + 1
    assert spark.read.parquet(f"{out}/trust").count() % 16 == 0


def test_consensus_beats_the_majority_when_skills_differ(spark):
    """Made-up runs: two are good, five copy one poor guess most of the time."""
    rng = random.Random(8)
    rows, truth = [], {}
    for item in range(2000):
        truth[item] = rng.choice("ABCD")
        guess = rng.choice("ABCD")
        letters = [truth[item] if rng.random() < 0.9 else rng.choice("ABCD") for _ in range(3)]
        letters += [guess if rng.random() < 0.5 else rng.choice([truth[item], *"ABCD"]) for _ in range(5)]
        rows.append((item, [4 * r + "ABCD".index(m) for r, m in enumerate(letters)]))
    votes = spark.createDataFrame(rows, "item_id long, votes array<int>")
    answers = judging.trusted_answers(votes, judging.estimate_trust(votes, 8, 40)).collect()
    majority = sum(Counter(v % 4 for v in votes).most_common(1)[0][0] == "ABCD".index(truth[item]) for item, votes in rows)
    assert sum(r.answer == truth[r.item_id] for r in answers) > majority + 100


def plain_difficulty(answers):
    """Newton steps over all abilities and all hardness values at once. ``answers``: (run, item, right)."""
    runs, items = sorted({a[0] for a in answers}), sorted({a[1] for a in answers})
    r, i = (np.array([names.index(a[k]) for a in answers]) for k, names in ((0, runs), (1, items)))
    x, size = np.array([a[2] for a in answers], float), len(runs) + len(items)
    value = np.zeros(size)
    for _ in range(60):
        p = 1 / (1 + np.exp(value[len(runs) + i] - value[r]))
        slope, bend = -value, np.eye(size)
        for k, ((a, b), residual, w) in enumerate(zip(zip(r, len(runs) + i), x - p, p * (1 - p))):
            slope[a] += residual
            slope[b] -= residual
            bend[a, a] += w
            bend[b, b] += w
            bend[a, b] -= w
            bend[b, a] -= w
        value = value + np.linalg.solve(bend, slope)
    chance = 1 / (1 + np.exp(value[None, len(runs):] - value[:len(runs), None]))
    return dict(zip(items, 1 - chance.mean(axis=0))), dict(zip(runs, value))


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_difficulty_equals_a_plain_fit(spark, request, tmp_folder, folder):
    folder = request.getfixturevalue(folder)
    key = {r.item_id: r.answer for r in read_table(spark, folder, "answer_key").collect()}
    answers = [(run, item, letter == key[item]) for run, item, letter in predictions(spark, folder) if item in key]
    difficulty, ability = plain_difficulty(answers)
    out = os.path.join(tmp_folder, "out")
    rows = jobs.question_difficulty(spark, folder, out=out).collect()
    assert {r.item_id: (r.n_runs, r.n_right) for r in rows} == {
        k: (sum(a[1] == k for a in answers), sum(a[2] for a in answers if a[1] == k)) for k in difficulty}
    assert all(math.isclose(r.difficulty, difficulty[r.item_id], abs_tol=1e-8) for r in rows)
    assert all(math.isclose(r.ability, ability[r.run_id], abs_tol=1e-8) for r in spark.read.parquet(out).collect())


def test_planted_difficulties_are_recovered(spark):
    """Made-up answers of 30 runs, of which the weaker half saw only every other item, so plain shares mislead."""
    rng = np.random.default_rng(5)
    ability, hard = rng.normal(size=30), rng.normal(size=300)
    rows, right = [], np.zeros(30)
    for item, h in enumerate(hard):
        runs = [r for r in range(30) if item % 2 or ability[r] > np.median(ability)]
        ok = [r for r in runs if rng.random() < 1 / (1 + math.exp(h - ability[r]))]
        right[ok] += 1
        rows.append((item, runs, len(ok)))
    table = spark.createDataFrame(rows, "item_id long, runs array<int>, n_right long")
    found = judging.item_difficulty(table, judging.estimate_abilities(table, right)).orderBy("item_id").toPandas().difficulty
    wrong = [1 - n / len(runs) for _, runs, n in rows]
    assert np.corrcoef(found, hard)[0, 1] > max(0.85, np.corrcoef(wrong, hard)[0, 1] + 0.02)


def test_intervals_cover_the_gap(spark, sf_mid):
    rows = jobs.run_gap_intervals(spark, sf_mid).collect()
    key = {r.item_id: r.answer for r in read_table(spark, sf_mid, "answer_key").collect()}
    key = {r.item_id: key[r.item_id] for r in read_table(spark, sf_mid, "test_items").collect() if r.item_id in key}
    letters = {(run, item): letter for run, item, letter in predictions(spark, sf_mid)}
    assert len(rows) == 28
    rng = np.random.default_rng(1)
    for r in rows:
        gaps = np.array([(letters.get((r.run_a, i)) == a) - int(letters.get((r.run_b, i)) == a) for i, a in key.items()])
        assert r.n == len(gaps) and math.isclose(r.gap, gaps.mean(), abs_tol=1e-12)
        drawn = gaps[rng.integers(0, len(gaps), (4000, len(gaps)))].mean(axis=1)
        assert (drawn < r.low - 1e-12).mean() < 0.045 and (drawn <= r.low + 1e-12).mean() > 0.005
        assert (drawn > r.high + 1e-12).mean() < 0.045 and (drawn >= r.high - 1e-12).mean() > 0.005
        assert r.clear == (r.low > 0 or r.high < 0)
    assert jobs.run_gap_intervals(spark, sf_mid).collect() == rows
