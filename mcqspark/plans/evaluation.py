"""Scoring jobs over model replies, the answer key and test items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mcqspark.operators import evaluate as ev
from mcqspark.operators.common import safe_ratio
from mcqspark.plans.oracle_sql import CHOSEN_REPLIES_SQL, WS_CLASS, strip_sql
from mcqspark.session import materialize, scratch_dir
from mcqspark.sources.tables import read_table


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def validate_model_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per run: accuracy counting unanswered items as wrong, and accuracy over answered items.

    Written below ``out``: ``details`` (every labelled item that a run answered, with the expected and
    the predicted letter), ``distribution`` (predicted letters per run) and ``confusion``.
    """
    replies, key = _tables(spark, folder, "replies", "answer_key")
    out = out or scratch_dir(spark, "validate_model_run")
    preds = materialize(ev.run_predictions(replies), "run_predictions")
    details = preds.join(key.select("item_id", F.col("answer").alias("expected")), "item_id")
    details.select("run_id", "item_id", "reply_id", "expected", "predicted",
                   F.coalesce(F.col("predicted") == F.col("expected"), F.lit(False)).alias("correct")
                   ).write.parquet(f"{out}/details")
    ev.answer_distribution(replies, preds=preds).write.parquet(f"{out}/distribution")
    ev.confusion_cells(replies, key, preds=preds).write.parquet(f"{out}/confusion")
    return ev.score_runs(replies, key, preds)


def accuracy_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and topic: labelled test items, unanswered, correct and accuracy."""
    replies, key, items = _tables(spark, folder, "replies", "answer_key", "test_items")
    labelled = ev.labelled_items(key, items, ["topic"])
    out = ev.accuracy_by(replies, labelled, ["topic"])
    return out.select("run_id", "topic", "n", "n_unparsed", "n_correct",
                      safe_ratio(F.col("n_correct"), F.col("n")).alias("accuracy"))


def compare_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: accuracy on the public and private subsets, their gap, and a rank by private score."""
    replies, key, items = _tables(spark, folder, "replies", "answer_key", "test_items")
    labelled = ev.labelled_items(key, items, ["subset"])
    per = ev.accuracy_by(replies, labelled, ["subset"])
    wide = (per.groupBy("run_id")
               .agg(F.sum(F.when(F.col("subset") == "public", F.col("n_correct"))).alias("_pc"),
                    F.sum(F.when(F.col("subset") == "public", F.col("n"))).alias("_pn"),
                    F.sum(F.when(F.col("subset") == "private", F.col("n_correct"))).alias("_vc"),
                    F.sum(F.when(F.col("subset") == "private", F.col("n"))).alias("_vn")))
    wide = (wide.withColumn("public_acc", safe_ratio(F.col("_pc"), F.col("_pn"), None))
                .withColumn("private_acc", safe_ratio(F.col("_vc"), F.col("_vn"), None))
                .withColumn("gap", F.col("public_acc") - F.col("private_acc")))
    w = Window.orderBy(F.desc_nulls_last("private_acc"))
    return wide.select("run_id", "public_acc", "private_acc", "gap",
                       F.dense_rank().over(w).cast("int").alias("rank"))


SLICE_DIMENSIONS = ["topic", "difficulty", "qtype"]


def slice_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: share and accuracy by topic, by difficulty, by question type, and overall."""
    replies, key, items = _tables(spark, folder, "replies", "answer_key", "test_items")
    labelled = ev.labelled_items(key, items, SLICE_DIMENSIONS)
    stacked = labelled.select(
        "item_id", "expected",
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
                            for d in SLICE_DIMENSIONS]
                          + [F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("value"))])
                  ).alias("s")).select("item_id", "expected", "s.dimension", "s.value")
    per = ev.accuracy_by(replies, stacked, ["dimension", "value"])
    run_total = F.sum(F.when(F.col("dimension") == "all", F.col("n"))).over(Window.partitionBy("run_id"))
    return per.select("run_id", "dimension", "value", "n",
                      safe_ratio(F.col("n"), run_total).alias("share"),
                      safe_ratio(F.col("n_correct"), F.col("n")).alias("accuracy"))


def answer_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: count and share of each predicted letter, zero rows included, plus 'none'."""
    (replies,) = _tables(spark, folder, "replies")
    return ev.answer_distribution(replies).select("run_id", "letter", "n", "share")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: labelled items by expected and predicted letter, ranked by size."""
    replies, key = _tables(spark, folder, "replies", "answer_key")
    return ev.confusion_matrix(replies, key).select(
        "run_id", "expected", "predicted", F.col("n").cast("bigint").alias("n"),
        F.col("rank").cast("int").alias("rank"))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: precision, recall, F1 and support per letter, with macro and weighted averages."""
    replies, key = _tables(spark, folder, "replies", "answer_key")
    return ev.classification_report(replies, key)


def error_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: the first five wrong or unanswered labelled items, with text cut to 100 characters."""
    replies, key, items = _tables(spark, folder, "replies", "answer_key", "test_items")
    labelled = ev.labelled_items(key, items, ["question"])
    out = ev.error_examples(replies, labelled)
    return out.withColumn("k", F.col("k").cast("int"))


def extraction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: share of chosen replies each extraction rule decided, and why the rest failed."""
    (replies,) = _tables(spark, folder, "replies")
    return ev.extraction_report(replies, "zh_last").select(
        "run_id", "rule", "n", "share", "share_of_unparsed")


def ensemble_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Majority letter per item across runs, ties to the earlier letter, with agreement."""
    (replies,) = _tables(spark, folder, "replies")
    return ev.ensemble_vote(replies)


def error_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each review tag and of each pair of tags on the same reply."""
    (tags,) = _tables(spark, folder, "review_tags")
    return ev.tag_cooccurrence(tags)


def tag_rates_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and review tag: tagged replies and their share of the run's replies and reviews."""
    tags, replies = _tables(spark, folder, "review_tags", "replies")
    return ev.tag_rates_by_run(tags, replies)


def run_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and hour: finished units, running total, percent, rate and estimated time left."""
    (replies,) = _tables(spark, folder, "replies")
    return ev.run_progress(replies)


def run_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and model: replies, failed calls, latency mean and quantiles, replies per second."""
    (replies,) = _tables(spark, folder, "replies")
    return ev.run_latency(replies)


def best_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluations that beat every earlier one in their training run, and each run's best step."""
    (log,) = _tables(spark, folder, "eval_log")
    return ev.best_checkpoints(log).select("run_id", "step", "accuracy", "is_new_best", "is_best")


def eval_log_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Per training run: evaluations, first and last accuracy, lowest loss, final distribution."""
    (log,) = _tables(spark, folder, "eval_log")
    return ev.eval_log_trends(log)


def run_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of runs: on how many items they agree, and which of the two is right."""
    replies, key, items = _tables(spark, folder, "replies", "answer_key", "test_items")
    preds = (ev.run_predictions(replies).filter(F.col("predicted").isNotNull())
               .join(items.select("item_id"), "item_id", "left_semi"))
    votes = (preds.groupBy("item_id").agg(F.collect_list(F.struct("run_id", "predicted")).alias("votes"))
                  .join(key.select("item_id", F.col("answer").alias("expected")), "item_id", "left"))
    a, b, expected = F.col("a.predicted"), F.col("b.predicted"), F.col("expected")
    pairs = (votes.select("expected", "votes", F.explode("votes").alias("a"))
                  .select("expected", "a", F.explode("votes").alias("b")).filter("a.run_id < b.run_id")
                  .groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b"))
                  .agg(F.count(F.lit(1)).alias("n_both"), F.count_if(a == b).alias("n_agree"),
                       F.count_if((a == expected) & (b == expected)).alias("both_right"),
                       F.count_if((a == expected) & (b != expected)).alias("only_a_right"),
                       F.count_if((a != expected) & (b == expected)).alias("only_b_right"),
                       F.count_if((a != expected) & (b != expected)).alias("both_wrong")))
    runs = ev.run_list(replies)
    grid = runs.select(F.col("run_id").alias("run_a")).join(runs.select(F.col("run_id").alias("run_b")),
                                                            F.col("run_a") < F.col("run_b"))
    counts = ["both_right", "only_a_right", "only_b_right", "both_wrong"]
    return (grid.join(pairs, ["run_a", "run_b"], "left").fillna(0, ["n_both", "n_agree", *counts])
                .select("run_a", "run_b", "n_both", "n_agree",
                        safe_ratio(F.col("n_agree"), F.col("n_both"), None).alias("agreement"), *counts))


def suspect_labels(spark: SparkSession, folder: str, min_votes: int = 2) -> DataFrame:
    """Test items whose answer key more than half of the runs contradict with the same letter."""
    replies, key, items = _tables(spark, folder, "replies", "answer_key", "test_items")
    votes = ev.run_predictions(replies).filter(F.col("predicted").isNotNull()).join(
        key.select("item_id", F.col("answer").alias("expected")), "item_id")
    letters = votes.groupBy("item_id", "expected", "predicted").agg(F.count(F.lit(1)).alias("n"))
    most = F.max(F.struct("n", "predicted"))
    per_item = letters.groupBy("item_id", "expected").agg(
        F.sum("n").alias("n_votes"), most.alias("most"),
        F.coalesce(F.sum(F.when(F.col("predicted") == F.col("expected"), F.col("n"))), F.lit(0)).alias("n_expected"))
    suspect = per_item.filter((F.col("n_votes") >= min_votes) & (2 * F.col("most.n") > F.col("n_votes"))
                              & (F.col("most.predicted") != F.col("expected")))
    return (suspect.join(items.select("item_id", "question"), "item_id", "left")
                   .select("item_id", "question", "expected", F.col("most.predicted").alias("suggested"), "n_votes",
                           F.col("most.n").alias("n_suggested"), "n_expected"))


RUN_AGREEMENT_SQL = f"""
WITH {CHOSEN_REPLIES_SQL},
p AS (SELECT run_id, item_id, predicted, answer FROM chosen LEFT JOIN answer_key USING (item_id)
      WHERE predicted IS NOT NULL AND item_id IN (SELECT item_id FROM test_items)),
r AS (SELECT DISTINCT run_id FROM replies),
g AS (SELECT x.run_id AS run_a, y.run_id AS run_b FROM r x, r y WHERE x.run_id < y.run_id),
m AS (SELECT x.run_id AS run_a, y.run_id AS run_b, x.predicted AS a, y.predicted AS b, x.answer AS k
      FROM p x JOIN p y ON x.item_id = y.item_id AND x.run_id < y.run_id)
SELECT run_a, run_b, count(a) AS n_both, count(*) FILTER (a = b) AS n_agree,
       CASE WHEN count(a) > 0 THEN count(*) FILTER (a = b) / count(a) END AS agreement,
       count(*) FILTER (a = k AND b = k) AS both_right, count(*) FILTER (a = k AND b <> k) AS only_a_right,
       count(*) FILTER (a <> k AND b = k) AS only_b_right, count(*) FILTER (a <> k AND b <> k) AS both_wrong
FROM g LEFT JOIN m USING (run_a, run_b) GROUP BY ALL
"""

SUSPECT_LABELS_SQL = f"""
WITH {CHOSEN_REPLIES_SQL},
v AS (SELECT item_id, answer AS expected, predicted, count(*) AS n FROM chosen JOIN answer_key USING (item_id)
      WHERE predicted IS NOT NULL GROUP BY ALL),
t AS (SELECT item_id, sum(n) AS n_votes, coalesce(sum(n) FILTER (predicted = expected), 0) AS n_expected FROM v GROUP BY ALL)
SELECT item_id, question, expected, predicted AS suggested, n_votes::BIGINT AS n_votes, n AS n_suggested,
       n_expected::BIGINT AS n_expected
FROM v JOIN t USING (item_id) LEFT JOIN test_items USING (item_id)
WHERE n_votes >= 2 AND 2 * n > n_votes AND predicted <> expected
"""



VALIDATE_MODEL_RUN_SQL = f"""
WITH {CHOSEN_REPLIES_SQL},
runs AS (SELECT DISTINCT run_id FROM replies),
per AS (SELECT c.run_id, count(*) FILTER (WHERE predicted IS NOT NULL) AS n_predicted,
               count(*) FILTER (WHERE predicted = k.answer) AS n_correct
        FROM chosen c JOIN answer_key k USING (item_id) GROUP BY c.run_id)
SELECT r.run_id, (SELECT count(*) FROM answer_key) AS n_labelled,
       coalesce(n_predicted, 0) AS n_predicted, coalesce(n_correct, 0) AS n_correct,
       coalesce(coalesce(n_correct, 0) / nullif((SELECT count(*) FROM answer_key), 0), 0) AS accuracy_all,
       coalesce(coalesce(n_correct, 0) / nullif(n_predicted, 0), 0) AS accuracy_answered
FROM runs r LEFT JOIN per USING (run_id)
"""

ACCURACY_BY_TOPIC_SQL = f"""
WITH {CHOSEN_REPLIES_SQL},
runs AS (SELECT DISTINCT run_id FROM replies),
lab AS (SELECT k.item_id, k.answer AS expected, t.topic FROM answer_key k JOIN test_items t USING (item_id)),
grid AS (SELECT r.run_id, l.* FROM runs r CROSS JOIN lab l)
SELECT g.run_id, g.topic, count(*) AS n,
       count(*) FILTER (WHERE c.predicted IS NULL) AS n_unparsed,
       count(*) FILTER (WHERE c.predicted = g.expected) AS n_correct,
       count(*) FILTER (WHERE c.predicted = g.expected) / count(*) AS accuracy
FROM grid g LEFT JOIN chosen c ON c.run_id = g.run_id AND c.item_id = g.item_id
GROUP BY g.run_id, g.topic
"""

COMPARE_RUNS_SQL = f"""
WITH {CHOSEN_REPLIES_SQL},
runs AS (SELECT DISTINCT run_id FROM replies),
lab AS (SELECT k.item_id, k.answer AS expected, t.subset FROM answer_key k JOIN test_items t USING (item_id)),
grid AS (SELECT r.run_id, l.* FROM runs r CROSS JOIN lab l),
acc AS (
  SELECT g.run_id,
         (count(*) FILTER (WHERE g.subset = 'public' AND c.predicted = g.expected))
           / nullif(count(*) FILTER (WHERE g.subset = 'public'), 0) AS public_acc,
         (count(*) FILTER (WHERE g.subset = 'private' AND c.predicted = g.expected))
           / nullif(count(*) FILTER (WHERE g.subset = 'private'), 0) AS private_acc
  FROM grid g LEFT JOIN chosen c ON c.run_id = g.run_id AND c.item_id = g.item_id
  GROUP BY g.run_id)
SELECT run_id, public_acc, private_acc, public_acc - private_acc AS gap,
       CAST(dense_rank() OVER (ORDER BY private_acc DESC NULLS LAST) AS INTEGER) AS rank
FROM acc
"""

SLICE_ACCURACY_SQL = f"""
WITH {CHOSEN_REPLIES_SQL},
runs AS (SELECT DISTINCT run_id FROM replies),
lab AS (SELECT k.item_id, k.answer AS expected, t.topic, t.difficulty, t.qtype
        FROM answer_key k JOIN test_items t USING (item_id)),
grid AS (SELECT r.run_id, l.*, c.predicted
         FROM runs r CROSS JOIN lab l
         LEFT JOIN chosen c ON c.run_id = r.run_id AND c.item_id = l.item_id),
stacked AS (
  SELECT run_id, 'topic' AS dimension, topic AS value, expected, predicted FROM grid
  UNION ALL SELECT run_id, 'difficulty', difficulty, expected, predicted FROM grid
  UNION ALL SELECT run_id, 'qtype', qtype, expected, predicted FROM grid
  UNION ALL SELECT run_id, 'all', 'all', expected, predicted FROM grid)
SELECT run_id, dimension, value, count(*) AS n,
       count(*) / (SELECT count(*) FROM lab) AS share,
       count(*) FILTER (WHERE predicted = expected) / count(*) AS accuracy
FROM stacked GROUP BY run_id, dimension, value
"""

ANSWER_DISTRIBUTION_SQL = f"""
WITH {CHOSEN_REPLIES_SQL},
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'none']) AS letter),
runs AS (SELECT DISTINCT run_id FROM chosen),
counted AS (SELECT run_id, coalesce(predicted, 'none') AS letter, count(*) AS n FROM chosen GROUP BY ALL),
tot AS (SELECT run_id, count(*) AS t FROM chosen GROUP BY run_id)
SELECT r.run_id, l.letter, coalesce(c.n, 0) AS n, coalesce(c.n, 0) / tot.t AS share
FROM runs r CROSS JOIN letters l
LEFT JOIN counted c ON c.run_id = r.run_id AND c.letter = l.letter
JOIN tot ON tot.run_id = r.run_id
"""

CONFUSION_CELLS_SQL = f"""
{CHOSEN_REPLIES_SQL},
runs AS (SELECT DISTINCT run_id FROM replies),
cells AS (
  SELECT r.run_id, k.answer AS expected, coalesce(c.predicted, 'none') AS predicted, count(*) AS n
  FROM runs r CROSS JOIN answer_key k
  LEFT JOIN chosen c ON c.run_id = r.run_id AND c.item_id = k.item_id
  GROUP BY ALL)"""

CONFUSION_MATRIX_SQL = f"""
WITH {CONFUSION_CELLS_SQL}
SELECT run_id, expected, predicted, n,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY n DESC, expected, predicted) AS INTEGER) AS rank
FROM cells
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {CONFUSION_CELLS_SQL},
letters AS (SELECT unnest(['A', 'B', 'C', 'D']) AS label),
per AS (
  SELECT r.run_id, l.label,
         coalesce(sum(n) FILTER (WHERE expected = l.label AND predicted = l.label), 0) AS tp,
         coalesce(sum(n) FILTER (WHERE predicted = l.label), 0) AS pn,
         coalesce(sum(n) FILTER (WHERE expected = l.label), 0) AS support
  FROM runs r CROSS JOIN letters l LEFT JOIN cells c ON c.run_id = r.run_id
  GROUP BY r.run_id, l.label),
prf AS (
  SELECT run_id, label, support,
         coalesce(tp / nullif(pn, 0), 0) AS precision, coalesce(tp / nullif(support, 0), 0) AS recall
  FROM per),
prf1 AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM prf)
SELECT run_id, label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM prf1
UNION ALL
SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM prf1 GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg',
       coalesce(sum(precision * support) / nullif(sum(support), 0), 0),
       coalesce(sum(recall * support) / nullif(sum(support), 0), 0),
       coalesce(sum(f1 * support) / nullif(sum(support), 0), 0), CAST(sum(support) AS BIGINT)
FROM prf1 GROUP BY run_id
"""

ERROR_EXAMPLES_SQL = f"""
WITH {CHOSEN_REPLIES_SQL},
runs AS (SELECT DISTINCT run_id FROM replies),
lab AS (SELECT k.item_id, k.answer AS expected, t.question FROM answer_key k JOIN test_items t USING (item_id)),
errs AS (
  SELECT r.run_id, l.item_id, l.expected, c.predicted, l.question, c.response,
         row_number() OVER (PARTITION BY r.run_id ORDER BY l.item_id) AS k
  FROM runs r CROSS JOIN lab l
  LEFT JOIN chosen c ON c.run_id = r.run_id AND c.item_id = l.item_id
  WHERE c.predicted IS NULL OR c.predicted <> l.expected)
SELECT run_id, CAST(k AS INTEGER) AS k, item_id, expected, predicted,
       substr(question, 1, 100) AS question, substr(response, 1, 100) AS response
FROM errs WHERE k <= 5
"""

EXTRACTION_REPORT_SQL = f"""
WITH {CHOSEN_REPLIES_SQL},
t AS (SELECT run_id, {strip_sql("coalesce(response, '')")} AS t FROM chosen),
ruled AS (
  SELECT run_id,
    CASE WHEN substr(t, 1, 1) IN ('A', 'B', 'C', 'D') THEN 'leading'
         WHEN regexp_matches(t, '答案[：:]{WS_CLASS}*[ABCD]') THEN 'answer_marker'
         WHEN regexp_matches(t, '選擇{WS_CLASS}*[ABCD]') THEN 'choose'
         WHEN regexp_matches(t, '[ABCD]') THEN 'last_capital'
         WHEN t = '' THEN 'empty' ELSE 'no_letter' END AS rule
  FROM t),
counts AS (SELECT run_id, rule, count(*) AS n FROM ruled GROUP BY ALL)
SELECT run_id, rule, n, n / sum(n) OVER (PARTITION BY run_id) AS share,
       CASE WHEN rule IN ('empty', 'no_letter')
            THEN n / sum(CASE WHEN rule IN ('empty', 'no_letter') THEN n END) OVER (PARTITION BY run_id) END
         AS share_of_unparsed
FROM counts
"""

ENSEMBLE_VOTE_SQL = f"""
WITH {CHOSEN_REPLIES_SQL},
votes AS (SELECT item_id, predicted, count(*) AS v FROM chosen WHERE predicted IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY v DESC, predicted) AS rn,
                  sum(v) OVER (PARTITION BY item_id) AS n_votes FROM votes)
SELECT item_id, predicted AS answer, CAST(n_votes AS BIGINT) AS n_votes, v / n_votes AS agreement
FROM ranked WHERE rn = 1
"""

ERROR_COOCCURRENCE_SQL = f"""
WITH t AS (SELECT DISTINCT reply_id, lower({strip_sql("tag")}) AS tag FROM review_tags),
n AS (SELECT count(DISTINCT reply_id) AS r FROM t),
singles AS (SELECT tag AS tag_a, CAST(NULL AS VARCHAR) AS tag_b, count(*) AS n_replies FROM t GROUP BY tag),
pairs AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_replies
          FROM t a JOIN t b ON a.reply_id = b.reply_id AND a.tag < b.tag GROUP BY ALL)
SELECT tag_a, tag_b, n_replies, n_replies / (SELECT r FROM n) AS share
FROM (SELECT * FROM singles UNION ALL SELECT * FROM pairs)
"""

TAG_RATES_BY_RUN_SQL = f"""
WITH t AS (SELECT DISTINCT reply_id, lower({strip_sql("tag")}) AS tag FROM review_tags),
j AS (SELECT r.run_id, t.reply_id, t.tag FROM t JOIN replies r USING (reply_id)),
per AS (SELECT run_id, tag, count(*) AS n_tagged FROM j GROUP BY run_id, tag),
rev AS (SELECT run_id, count(DISTINCT reply_id) AS n_reviewed FROM j GROUP BY run_id),
tot AS (SELECT run_id, count(*) AS n_replies FROM replies GROUP BY run_id)
SELECT run_id, tag, n_tagged, n_reviewed, n_replies,
       coalesce(n_tagged / nullif(n_replies, 0), 0) AS share_of_replies,
       coalesce(n_tagged / nullif(n_reviewed, 0), 0) AS share_of_reviewed
FROM per JOIN rev USING (run_id) JOIN tot USING (run_id)
"""

RUN_PROGRESS_SQL = """
WITH units AS (
  SELECT run_id, item_id, sample_no, min(finished_at) FILTER (WHERE error IS NULL) AS done_at
  FROM replies GROUP BY ALL),
totals AS (SELECT run_id, count(*) AS total FROM units GROUP BY run_id),
starts AS (SELECT run_id, min(started_at) AS s FROM replies GROUP BY run_id),
hourly AS (SELECT run_id, date_trunc('hour', done_at) AS hour, count(*) AS n_done
           FROM units WHERE done_at IS NOT NULL GROUP BY ALL),
cum AS (SELECT h.*, sum(n_done) OVER (PARTITION BY run_id ORDER BY hour) AS cum_done FROM hourly h),
calc AS (
  SELECT c.run_id, c.hour, c.n_done, CAST(c.cum_done AS BIGINT) AS cum_done, t.total,
         100.0 * c.cum_done / t.total AS pct,
         c.cum_done / greatest(0.001, epoch_us(c.hour + INTERVAL 1 HOUR) / 1e6 - epoch_us(s.s) / 1e6) AS rate
  FROM cum c JOIN totals t USING (run_id) JOIN starts s USING (run_id))
SELECT run_id, hour, n_done, cum_done, total, pct, rate, (total - cum_done) / rate AS eta_seconds FROM calc
"""

BEST_CHECKPOINTS_SQL = """
WITH per AS (SELECT run_id, step, max(accuracy) AS accuracy FROM eval_log WHERE accuracy IS NOT NULL GROUP BY ALL),
marked AS (
  SELECT *, accuracy > greatest(coalesce(max(accuracy) OVER (PARTITION BY run_id ORDER BY step
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS is_new_best,
         row_number() OVER (PARTITION BY run_id ORDER BY accuracy DESC, step) = 1 AS is_best
  FROM per)
SELECT run_id, step, accuracy, is_new_best, is_best FROM marked
"""
