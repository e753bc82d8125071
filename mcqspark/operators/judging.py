"""Judging runs and questions by each other: whom to trust, what is hard, and which gaps are real.

Both estimates here work in rounds. What a round needs of the items depends only on how the runs
answered them, so items with the same answers are counted once and read as one row. Each task sends
the sums over its rows to the driver, a table of runs; everything else stays where it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mcqspark.functions.letters import LETTERS
from mcqspark.session import materialize

N = len(LETTERS)


def coded(value: Column, names: Sequence[str]) -> Column:
    """The place of a value in a short list of names, from 0."""
    return F.array_position(F.array(*map(F.lit, names)), value).cast("int") - 1


def _lists(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """All members of a batch's lists end to end, and the row that each belongs to."""
    lists = batch.column(column)
    sizes = np.diff(lists.offsets.to_numpy())
    return lists.flatten().to_numpy(), np.repeat(np.arange(batch.num_rows), sizes)


def _sums(table: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all batches of all tasks."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [part(batch) for batch in batches if batch.num_rows]
        if sums:
            yield pa.record_batch([pa.array([np.sum(sums, axis=0)], pa.list_(pa.float64()))], names=["sums"])

    return np.sum([row.sums for row in table.mapInArrow(total, "sums array<double>").collect()], axis=0)


# Whom to trust --------------------------------------------------------------------------------

def estimate_trust(votes: DataFrame, runs: int, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """How often each letter is right, and each run's chance of voting one letter when another is right.

    The estimate of Dawid and Skene (1979) without any known answer. ``votes`` has a row for each item
    with votes: ``votes``, an array of ``run * 4 + letter``. Returns the letters' shares and a table
    [run, right letter, voted letter]. Rounds end early once nothing changes any more.
    """
    alike = votes.groupBy("votes").agg(F.count("*").cast("double").alias("n"))
    alike = materialize(alike, "equal_votes")
    trust = None
    for _ in range(rounds):
        sums = _sums(alike, lambda batch, trust=trust: _belief_sums(batch, trust, runs))
        shares, voted = sums[:N] / sums[:N].sum(), sums[N:].reshape(runs, N, N)
        new = shares, (1 + voted) / (N + voted.sum(axis=2, keepdims=True))
        if trust and all(map(np.array_equal, trust, new)):
            break
        trust = new
    return trust


def beliefs(batch: pa.RecordBatch, trust: tuple[np.ndarray, np.ndarray] | None) -> np.ndarray:
    """Per row and letter, the belief that it is right: its share of the votes if nothing is known of the runs."""
    votes, row = _lists(batch, "votes")
    if trust is None:
        counts = np.bincount(row * N + votes % N, minlength=batch.num_rows * N).reshape(-1, N)
        return counts / counts.sum(axis=1, keepdims=True)
    with np.errstate(divide="ignore"):
        shares, chances = map(np.log, trust)
    found = np.tile(shares, (batch.num_rows, 1))
    for letter in range(N):
        found[:, letter] += np.bincount(row, chances[votes // N, letter, votes % N], batch.num_rows)
    found = np.exp(found - found.max(axis=1, keepdims=True))
    return found / found.sum(axis=1, keepdims=True)


def _belief_sums(batch: pa.RecordBatch, trust: tuple | None, runs: int) -> np.ndarray:
    found = beliefs(batch, trust) * batch.column("n").to_numpy()[:, None]
    votes, row = _lists(batch, "votes")
    voted = [np.bincount(votes // N * N + votes % N, found[row, letter], runs * N).reshape(runs, N) for letter in range(N)]
    return np.concatenate([found.sum(axis=0), np.stack(voted, axis=1).ravel()])


def trusted_answers(votes: DataFrame, trust: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Per row of ``votes`` (``item_id``, ``votes``), the ``answer`` believed in most and that ``belief``."""
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = beliefs(batch, trust)
            best = np.argmax(found >= found.max(axis=1, keepdims=True) - 1e-9, axis=1) if batch.num_rows else np.zeros(0, int)
            yield pa.record_batch([batch.column("item_id"), pa.array([LETTERS[k] for k in best], pa.string()),
                                   pa.array(found[np.arange(len(best)), best]), pa.array(np.diff(batch.column("votes").offsets), pa.int64())],
                                  names=["item_id", "answer", "belief", "n_votes"])

    return votes.select("item_id", "votes").mapInArrow(answer, "item_id long, answer string, belief double, n_votes long")


# What is hard ---------------------------------------------------------------------------------

def estimate_abilities(responses: DataFrame, right: np.ndarray) -> np.ndarray:
    """Each run's ability under the Rasch model with a standard normal prior on abilities and hardness.

    ``responses`` has a row for each item: ``runs`` (array of the runs that answered) and ``n_right``;
    ``right`` is each run's number of right answers. Given the abilities, every item's hardness follows
    from these two alone. So Newton steps are taken in the abilities, with every hardness at its best.
    """
    alike = materialize(responses.groupBy("runs", "n_right").agg(F.count("*").cast("double").alias("n")), "equal_responses")
    ability, size = np.zeros(len(right)), len(right)
    for _ in range(100):
        sums = _sums(alike, lambda batch, ability=ability: _slopes(batch, ability))
        slope = right - sums[:size] - ability
        bend = np.eye(size) + np.diag(sums[size:2 * size]) - sums[2 * size:].reshape(size, size)
        step = np.linalg.solve(bend, slope)
        ability = ability + step * min(1, 2 / max(np.abs(step).max(), 1e-300))
        if np.abs(step).max() < 1e-12:
            break
    return ability


def _chances(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def hardness(batch: pa.RecordBatch, ability: np.ndarray) -> np.ndarray:
    """Per row the hardness that suits its answers best, given the runs' abilities."""
    runs, row = _lists(batch, "runs")
    right, found = batch.column("n_right").to_numpy(), np.zeros(batch.num_rows)
    for _ in range(200):
        p = _chances(ability[runs] - found[row])
        step = (np.bincount(row, p, batch.num_rows) - right - found) / (1 + np.bincount(row, p * (1 - p), batch.num_rows))
        found += np.clip(step, -2, 2)
        if np.abs(step).max(initial=0) < 1e-13:
            break
    return found


def _slopes(batch: pa.RecordBatch, ability: np.ndarray) -> np.ndarray:
    """Sums over items: expected right answers and their variance per run, and what hardness takes back of the latter."""
    runs, row = _lists(batch, "runs")
    n, size = batch.column("n").to_numpy(), len(ability)
    p = _chances(ability[runs] - hardness(batch, ability)[row])
    spread = np.zeros((batch.num_rows, size))
    spread[row, runs] = p * (1 - p)
    taken = (spread * (n / (1 + spread.sum(axis=1)))[:, None]).T @ spread
    return np.concatenate([np.bincount(runs, p * n[row], size), n @ spread, taken.ravel()])


def item_difficulty(responses: DataFrame, ability: np.ndarray) -> DataFrame:
    """Per row of ``responses`` (``item_id``, ``runs``, ``n_right``), how likely a run taken at random is to fail."""
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = _chances(ability[None, :] - hardness(batch, ability)[:, None]).mean(axis=1)
            yield pa.record_batch([batch.column("item_id"), pa.array(np.diff(batch.column("runs").offsets), pa.int64()),
                                   batch.column("n_right"), pa.array(1 - chance)], names=["item_id", "n_runs", "n_right", "difficulty"])

    return responses.select("item_id", "runs", "n_right").mapInArrow(rate, "item_id long, n_runs long, n_right long, difficulty double")


# Which gaps are real --------------------------------------------------------------------------

def gap_intervals(pairs: DataFrame, share: float = 0.95, draws: int = 20_000) -> DataFrame:
    """Add to pairs of runs the ``gap`` in accuracy, its interval from ``low`` to ``high``, and whether it is ``clear``.

    ``pairs`` has ``run_a``, ``run_b``, ``n`` items, and how many only run_a (``only_a``) or only run_b (``only_b``) has
    right. Drawing n items with replacement draws just these counts from a multinomial distribution, so the
    bootstrap needs no items. Draws are seeded by the runs' names.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for r in rows:
                n, a, b = r["n"], r.pop("only_a"), r.pop("only_b")
                r["gap"] = r["low"] = r["high"] = r["clear"] = None
                if n:
                    random = np.random.default_rng(int(md5(f"{r['run_a']}\n{r['run_b']}".encode()).hexdigest()[:16], 16))
                    drawn = random.multinomial(n, [a / n, b / n, max(0.0, 1 - a / n - b / n)], draws)
                    low, high = np.quantile(drawn[:, 0] - drawn[:, 1], [(1 - share) / 2, (1 + share) / 2], method="inverted_cdf") / n
                    r |= {"gap": (a - b) / n, "low": float(low), "high": float(high), "clear": bool(low > 0 or high < 0)}
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("run_a", pa.string()), ("run_b", pa.string()), ("n", pa.int64()), ("gap", pa.float64()),
                        ("low", pa.float64()), ("high", pa.float64()), ("clear", pa.bool_())])
    return pairs.select("run_a", "run_b", "n", "only_a", "only_b").mapInArrow(
        judge, "run_a string, run_b string, n long, gap double, low double, high double, clear boolean")
