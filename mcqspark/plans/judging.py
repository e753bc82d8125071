"""Jobs that judge runs and test questions by each other."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mcqspark.functions.letters import LETTERS, first_letter
from mcqspark.operators import evaluate as ev
from mcqspark.operators import judging
from mcqspark.session import materialize, scratch_dir
from mcqspark.sources import files
from mcqspark.sources.tables import read_table


def _run_names(replies: DataFrame) -> list[str]:
    return sorted(r.run_id for r in ev.run_list(replies).collect())


def consensus_submission(spark: SparkSession, folder: str, rounds: int = 100, out: str | None = None) -> DataFrame:
    """One submission from all runs, each trusted as far as its agreement with the others warrants.

    The answer key is not used, so this also works on items without one. Items without any vote get 'A'.
    Written below ``out``: ``submission``, one CSV file, and ``trust``, each run's estimated chances of
    voting one letter when another is right.
    """
    items, replies = read_table(spark, folder, "test_items").select("item_id"), read_table(spark, folder, "replies")
    runs = _run_names(replies)
    vote = judging.coded(F.col("run_id"), runs) * judging.N + judging.coded(F.col("predicted"), LETTERS)
    votes = (ev.run_predictions(replies).where("predicted is not null").join(items, "item_id", "left_semi")
               .groupBy("item_id").agg(F.sort_array(F.collect_list(vote)).alias("votes")))
    votes = materialize(votes, "item_votes")
    trust = judging.estimate_trust(votes, len(runs), rounds)
    out = out or scratch_dir(spark, "consensus_submission")
    chances = [(run, right, voted, float(trust[1][r, t, m])) for r, run in enumerate(runs)
               for t, right in enumerate(LETTERS) for m, voted in enumerate(LETTERS)] if trust else []
    spark.createDataFrame(chances, "run_id string, right_letter string, voted_letter string, chance double").write.parquet(f"{out}/trust")
    answered = judging.trusted_answers(votes, trust) if trust else votes.selectExpr("item_id", "'A' answer", "double(null) belief", "0L n_votes")
    full = (items.join(answered, "item_id", "left")
                 .select("item_id", F.coalesce("answer", F.lit("A")).alias("answer"), "belief", F.coalesce("n_votes", F.lit(0)).cast("long").alias("n_votes")))
    full = materialize(full, "consensus_rows")
    files.write_submission(full, f"{out}/submission", id_col="item_id")
    return full


def question_difficulty(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """How hard each labelled question is, allowing for how able the runs that answered it are.

    A share of wrong answers alone would make a question look easy if only strong runs saw it. The
    result can serve as the score that a quality gate or a balanced test set needs. The runs'
    abilities are written as ``out``.
    """
    replies, key = read_table(spark, folder, "replies"), read_table(spark, folder, "answer_key")
    answered = ev.run_predictions(replies).join(key.select("item_id", F.col("answer").alias("expected")), "item_id")
    scored = materialize(answered.select("run_id", "item_id", F.coalesce(F.col("predicted") == F.col("expected"), F.lit(False)).alias("right")),
                         "scored_answers")
    per_run = {r.run_id: r.n for r in scored.groupBy("run_id").agg(F.count_if("right").alias("n")).collect()}
    runs = sorted(per_run)
    responses = materialize(scored.groupBy("item_id").agg(F.sort_array(F.collect_list(judging.coded(F.col("run_id"), runs))).alias("runs"),
                                                          F.count_if("right").alias("n_right")), "item_responses") if runs else None
    ability = judging.estimate_abilities(responses, np.array([float(per_run[r]) for r in runs])) if runs else []
    spark.createDataFrame([(run, float(a)) for run, a in zip(runs, ability)], "run_id string, ability double"
                          ).write.parquet(out or scratch_dir(spark, "run_abilities"))
    if not runs:
        return spark.createDataFrame([], "item_id long, n_runs long, n_right long, difficulty double")
    return judging.item_difficulty(responses, ability)


def run_gap_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """For every pair of runs, the gap in accuracy on the same items and its 95% interval.

    Tells progress from chance before a run replaces another. Unanswered items are wrong.
    """
    replies, key, items = (read_table(spark, folder, t) for t in ("replies", "answer_key", "test_items"))
    labelled = materialize(ev.labelled_items(key, items), "labelled_items")
    runs, n = _run_names(replies), labelled.count()
    # Items that the same runs have right are counted once, before any pair is made.
    right = (ev.run_predictions(replies).join(labelled, "item_id").where("predicted = expected")
               .groupBy("item_id").agg(F.sort_array(F.collect_list("run_id")).alias("runs"))
               .groupBy("runs").agg(F.count("*").alias("n")))
    shared = (right.select(F.explode("runs").alias("run_a"), "runs", "n").select("run_a", F.explode("runs").alias("run_b"), "n")
                   .groupBy("run_a", "run_b").agg(F.sum("n").alias("both")))
    shared = {(r.run_a, r.run_b): r.both for r in shared.collect()}
    pairs = [(a, b, n, shared.get((a, a), 0) - shared.get((a, b), 0), shared.get((b, b), 0) - shared.get((a, b), 0))
             for a, b in combinations(runs, 2)]
    return judging.gap_intervals(spark.createDataFrame(pairs, "run_a string, run_b string, n long, only_a long, only_b long"))


def sampled_run_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the accuracy of a single sample, of the vote over an item's samples, and of its best sample.

    Shows whether sampling several completions pays, and how much a better choice among them could gain.
    """
    replies, key = read_table(spark, folder, "replies"), read_table(spark, folder, "answer_key")
    tries = replies.where("error is null").select("run_id", "item_id", "sample_no", F.struct(
        (-F.col("attempt")).alias("late"), "reply_id", first_letter("response").alias("letter")).alias("reply"))
    samples = tries.groupBy("run_id", "item_id", "sample_no").agg(F.min("reply").alias("reply"))
    votes = [F.struct(F.count_if(F.col("reply.letter") == letter).alias("n"), F.lit(-k).alias("early"), F.lit(letter).alias("letter"))
             for k, letter in enumerate(LETTERS)]
    items = (samples.join(key.select("item_id", "answer"), "item_id").groupBy("run_id", "item_id", "answer")
                    .agg(F.count("*").alias("n"), F.count_if(F.col("reply.letter") == F.col("answer")).alias("right"),
                         F.greatest(*votes).alias("vote")))
    voted = (F.col("vote.n") > 0) & (F.col("vote.letter") == F.col("answer"))
    return items.groupBy("run_id").agg(
        F.count("*").alias("n_items"), F.sum("n").alias("n_samples"), F.avg(F.col("right") / F.col("n")).alias("single"),
        F.avg(voted.cast("double")).alias("voted"), F.avg((F.col("right") > 0).cast("double")).alias("best"))


SAMPLED_RUN_ACCURACY_SQL = """
WITH s AS (SELECT run_id, item_id, sample_no, nullif(regexp_extract(upper(response), '[ABCD]', 0), '') AS letter
           FROM replies WHERE error IS NULL
           QUALIFY row_number() OVER (PARTITION BY run_id, item_id, sample_no ORDER BY attempt DESC, reply_id) = 1),
c AS (SELECT run_id, item_id, letter, count(*) AS k FROM s WHERE letter IS NOT NULL GROUP BY ALL),
v AS (SELECT run_id, item_id, letter FROM c
      QUALIFY row_number() OVER (PARTITION BY run_id, item_id ORDER BY k DESC, letter) = 1),
i AS (SELECT run_id, item_id, answer, count(*) AS n, count(*) FILTER (WHERE letter = answer) AS ok
      FROM s JOIN answer_key USING (item_id) GROUP BY ALL)
SELECT run_id, count(*) AS n_items, CAST(sum(n) AS BIGINT) AS n_samples, avg(ok / n) AS single,
       avg(CASE WHEN letter = answer THEN 1.0 ELSE 0.0 END) AS voted, avg(CASE WHEN ok > 0 THEN 1.0 ELSE 0.0 END) AS best
FROM i LEFT JOIN v USING (run_id, item_id) GROUP BY run_id
"""
