"""Submission jobs: per-run submissions, gap filling, checkpoints and resumable inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mcqspark.functions.extract import PROFILE_DEFAULTS
from mcqspark.functions.letters import first_letter
from mcqspark.operators import evaluate as ev
from mcqspark.operators import submission as sub
from mcqspark.plans.oracle_sql import CHOSEN_REPLIES_SQL
from mcqspark.session import materialize, scratch_dir
from mcqspark.sources import files
from mcqspark.sources.tables import read_table


def first_run(df: DataFrame) -> str | None:
    """The smallest run_id present: the default run when a job is asked about one run."""
    row = df.agg(F.min("run_id").alias("r")).collect()[0]
    return row["r"]


def run_submission(replies: DataFrame, items: DataFrame, run_id: str, default: str = "A") -> DataFrame:
    """One row per test item of a run, plus items the run replied to outside the test set.

    The answer is the first A-D in the chosen reply (latest attempt, then smallest reply_id, among
    successful first samples), or ``default`` when there is no reply or no letter.
    """
    r = replies.filter(F.col("run_id") == run_id)
    preds = ev.run_predictions(r).select("item_id", F.col("predicted").alias("answer"))
    ids = items.select("item_id").unionByName(r.select("item_id")).distinct()
    return (ids.join(preds, "item_id", "left")
               .select("item_id", F.coalesce("answer", F.lit(default)).alias("answer")))


def validation_submission(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """A run's submission (first letter of each reply, 'A' when none), written as 'ID,answer' CSV."""
    replies = read_table(spark, folder, "replies")
    items = read_table(spark, folder, "test_items")
    run_id = run_id or first_run(replies)
    out = materialize(run_submission(replies, items, run_id), "validation_submission_rows")
    path = scratch_dir(spark, "validation_submission")
    files.write_submission(out.withColumnRenamed("item_id", "id"), path)
    return out.orderBy("item_id")


def write_submission_csv(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Write a run's submission as one sorted CSV file and describe the file's lines."""
    replies = read_table(spark, folder, "replies")
    items = read_table(spark, folder, "test_items")
    run_id = run_id or first_run(replies)
    out = run_submission(replies, items, run_id)
    path = scratch_dir(spark, "submission_csv")
    files.write_submission(out.withColumnRenamed("item_id", "id"), path)
    back = files.read_bank_csv(spark, path, row_index="row_no")
    return back.select(F.col("row_no").cast("bigint"), F.col("ID").cast("bigint").alias("id"), F.col("answer"))


def final_submission_cascade(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """The final prediction job of a run: cascade extraction, X for gaps, one CSV sorted by item ID.

    Replies are chosen per item as for validation; the cascade decides the letter and the rule. Test
    items that the run never answered are filled with X.
    """
    replies = read_table(spark, folder, "replies")
    items = read_table(spark, folder, "test_items").select("item_id")
    run_id = run_id or first_run(replies)
    judged = ev.with_extraction(replies.filter(F.col("run_id") == run_id), "cascade", default=PROFILE_DEFAULTS["cascade"])
    chosen = ev.chosen_replies(judged.select("run_id", "item_id", "reply_id", "error", "sample_no", "attempt", "submitted", "rule"))
    out = (items.distinct().join(chosen.select("item_id", "submitted", "rule"), "item_id", "full")
           .select(F.lit(run_id).alias("run_id"), "item_id", F.coalesce("submitted", F.lit("X")).alias("answer"),
                   F.coalesce("rule", F.lit("NO_REPLY")).alias("rule"),
                   F.col("submitted").isNull().alias("filled")))
    # Written once: the CSV and the returned table read it instead of extracting twice.
    out = materialize(out, "final_submission_rows")
    files.write_submission(out.withColumnRenamed("item_id", "id"), scratch_dir(spark, "final_submission"))
    return out


def complete_submission(spark: SparkSession, folder: str, run_id: str | None = None,
                        default: str = "X") -> DataFrame:
    """A run's checkpointed answers for every test item, the default where none was saved."""
    ck = read_table(spark, folder, "checkpoints")
    items = read_table(spark, folder, "test_items")
    run_id = run_id or first_run(ck)
    preds = sub.checkpoint_predictions(ck, run_id)
    return sub.complete_submission(items, preds, default)


def default_invalid_answers(spark: SparkSession, folder: str, default: str = "A") -> DataFrame:
    """Checkpoint answers outside A-D replaced by the default, with a repaired flag."""
    ck = read_table(spark, folder, "checkpoints").select("ckpt_row", "answer")
    return sub.default_invalid(ck, "answer", default).select("ckpt_row", "answer", "repaired")


def constant_baseline(spark: SparkSession, folder: str, letter: str = "A") -> DataFrame:
    """The same letter for every test item."""
    return sub.constant_baseline(read_table(spark, folder, "test_items"), letter)


def validate_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Checks of each run's checkpoint taken as a submission: letters, order, duplicates, IDs 1..N."""
    ck = read_table(spark, folder, "checkpoints")
    return sub.submission_checks(sub.checkpoint_as_submission(ck))


def checkpoint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: checkpoint rows, repeated, conflicting and unknown refs, placeholders, missing items."""
    ck = read_table(spark, folder, "checkpoints")
    items = read_table(spark, folder, "test_items")
    return sub.checkpoint_audit(ck, items)


def resume_pending_items(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Test items a run still has to answer: those whose ID is not in its checkpoint."""
    ck = read_table(spark, folder, "checkpoints")
    items = read_table(spark, folder, "test_items")
    run_id = run_id or first_run(ck)
    return sub.pending_items(items, ck, run_id).select(
        "item_id", "question", "option_a", "option_b", "option_c", "option_d")


def merge_checkpoint_results(spark: SparkSession, folder: str, run_id: str | None = None,
                             store: str | None = None) -> DataFrame:
    """Old checkpointed answers plus new answers for pending items, one row per item reference.

    ``store`` is the folder of results added after the checkpoint. Answers for items that neither
    the checkpoint nor the store has are appended to it; nothing in it is ever rewritten.
    """
    ck = read_table(spark, folder, "checkpoints")
    items = read_table(spark, folder, "test_items")
    replies = read_table(spark, folder, "replies")
    run_id = run_id or first_run(ck)
    store = store or scratch_dir(spark, "checkpoint_store")
    # Appending no rows makes sure that there is a store to read.
    spark.createDataFrame([], STORED_RESULT).write.mode("append").parquet(store)
    stored = spark.read.schema(STORED_RESULT).parquet(store).where(F.col("run_id") == run_id)
    pending = (sub.pending_items(items.select("item_id"), ck, run_id)
               .select("item_id", F.col("item_id").cast("string").alias("item_ref"))
               .join(stored.select("item_ref"), "item_ref", "left_anti"))
    preds = ev.run_predictions(replies.filter(F.col("run_id") == run_id)).select("item_id", "predicted")
    (pending.join(preds, "item_id", "left")
            .select(F.lit(run_id).alias("run_id"), "item_ref", F.coalesce("predicted", F.lit("X")).alias("answer"))
            .write.mode("append").parquet(store))
    old = sub.latest_per_ref(ck, run_id).select("item_ref", "answer", F.lit("checkpoint").alias("origin"))
    added = spark.read.schema(STORED_RESULT).parquet(store).where(F.col("run_id") == run_id)
    return old.unionByName(added.select("item_ref", "answer", F.lit("new").alias("origin")))


STORED_RESULT = "run_id string, item_ref string, answer string"


def check_submission_files(spark: SparkSession, folder: str, header: str = "id,answer") -> DataFrame:
    """Per stored submission file: header, line format, order, repeats and gaps of the ids."""
    return sub.file_checks(read_table(spark, folder, "submission_lines"), header)


def write_details_audit(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Per labelled test item of a run: expected and predicted letters and a shortened response.

    Written as CSV that starts with a UTF-8 byte-order mark, so spreadsheet tools read the Chinese
    text correctly.
    """
    replies = read_table(spark, folder, "replies")
    key = read_table(spark, folder, "answer_key")
    items = read_table(spark, folder, "test_items")
    run_id = run_id or first_run(replies)
    labelled = ev.labelled_items(key, items, ["question"])
    out = materialize(ev.details(replies, labelled, run_id), "details_rows")
    files.write_details(out, scratch_dir(spark, "details_audit"), bom=True)
    return out


_RUN_OF_REPLIES = "(SELECT min(run_id) FROM replies)"
_RUN_OF_CHECKPOINTS = "(SELECT min(run_id) FROM checkpoints)"

VALIDATION_SUBMISSION_SQL = f"""
WITH {CHOSEN_REPLIES_SQL},
ids AS (SELECT item_id FROM test_items UNION SELECT item_id FROM replies WHERE run_id = {_RUN_OF_REPLIES})
SELECT i.item_id, coalesce(c.predicted, 'A') AS answer
FROM ids i LEFT JOIN chosen c ON c.item_id = i.item_id AND c.run_id = {_RUN_OF_REPLIES}
"""

WRITE_SUBMISSION_CSV_SQL = f"""
WITH v AS ({VALIDATION_SUBMISSION_SQL})
SELECT row_number() OVER (ORDER BY item_id) AS row_no, item_id AS id, answer FROM v
"""

_CHECKPOINT_PREDICTIONS_SQL = f"""
preds AS (
  SELECT item_id, answer FROM (
    SELECT CAST(regexp_replace(item_ref, '\\.0$', '') AS BIGINT) AS item_id, answer,
           row_number() OVER (PARTITION BY CAST(regexp_replace(item_ref, '\\.0$', '') AS BIGINT)
                              ORDER BY saved_at DESC, ckpt_row DESC) AS rn
    FROM checkpoints
    WHERE run_id = {_RUN_OF_CHECKPOINTS} AND regexp_matches(item_ref, '^[+-]?[0-9]+(\\.0)?$'))
  WHERE rn = 1)"""

COMPLETE_SUBMISSION_SQL = f"""
WITH {_CHECKPOINT_PREDICTIONS_SQL},
ids AS (SELECT DISTINCT item_id FROM test_items)
SELECT coalesce(i.item_id, p.item_id) AS item_id, coalesce(p.answer, 'X') AS answer, p.answer IS NULL AS filled
FROM ids i FULL OUTER JOIN preds p ON i.item_id = p.item_id
"""

DEFAULT_INVALID_ANSWERS_SQL = """
SELECT ckpt_row, CASE WHEN answer IN ('A', 'B', 'C', 'D') THEN answer ELSE 'A' END AS answer,
       NOT coalesce(answer IN ('A', 'B', 'C', 'D'), false) AS repaired
FROM checkpoints
"""

CONSTANT_BASELINE_SQL = "SELECT item_id, 'A' AS answer FROM test_items"

VALIDATE_SUBMISSION_SQL = """
WITH s AS (
  SELECT run_id, item_ref AS id, answer,
         row_number() OVER (PARTITION BY run_id ORDER BY saved_at, ckpt_row) AS position,
         CASE WHEN regexp_matches(item_ref, '^[+-]?[0-9]+$') THEN TRY_CAST(item_ref AS BIGINT) END AS int_id
  FROM checkpoints),
f AS (SELECT run_id, bool_and(int_id IS NOT NULL) AS all_int FROM s GROUP BY run_id),
b AS (
  SELECT s.run_id, count(*) FILTER (WHERE CASE WHEN f.all_int THEN s.int_id < p.int_id ELSE s.id < p.id END) AS breaks
  FROM s JOIN s p ON p.run_id = s.run_id AND p.position = s.position - 1 JOIN f ON f.run_id = s.run_id
  GROUP BY s.run_id),
a AS (
  SELECT run_id, count(*) AS n_rows,
         count(*) FILTER (WHERE answer IS NULL OR answer NOT IN ('A', 'B', 'C', 'D')) AS n_bad_answer,
         count(*) - count(DISTINCT (id, answer)) AS n_duplicate_rows,
         count(*) - count(DISTINCT id) AS n_duplicate_ids,
         bool_and(int_id IS NOT NULL) AND count(DISTINCT int_id) = count(*) AND min(int_id) = 1
           AND max(int_id) = count(*) AND count(DISTINCT id) = count(*) AS ids_dense
  FROM s GROUP BY run_id)
SELECT a.run_id, n_rows, n_bad_answer, CAST(coalesce(breaks, 0) AS BIGINT) AS n_order_breaks,
       n_duplicate_rows, n_duplicate_ids, ids_dense,
       n_bad_answer = 0 AND coalesce(breaks, 0) = 0 AND n_duplicate_rows = 0 AND n_duplicate_ids = 0
         AND ids_dense AS valid
FROM a LEFT JOIN b USING (run_id)
"""

CHECKPOINT_AUDIT_SQL = r"""
WITH ck AS (
  SELECT *, CASE WHEN regexp_matches(item_ref, '^[+-]?[0-9]+(\.0)?$')
                 THEN CAST(regexp_replace(item_ref, '\.0$', '') AS BIGINT) END AS item
  FROM checkpoints),
per_ref AS (
  SELECT run_id, coalesce(CAST(item AS VARCHAR), item_ref) AS ref, item, count(*) AS n,
         count(DISTINCT answer) AS answers,
         count(*) FILTER (WHERE answer IS NULL OR answer NOT IN ('A', 'B', 'C', 'D')) AS placeholders
  FROM ck GROUP BY run_id, coalesce(CAST(item AS VARCHAR), item_ref), item),
refs AS (
  SELECT p.*, t.item_id IS NOT NULL AS known
  FROM per_ref p LEFT JOIN (SELECT DISTINCT item_id FROM test_items) t ON t.item_id = p.item),
per_run AS (
  SELECT run_id, sum(n) AS n_rows, count(*) AS n_refs, count(*) FILTER (WHERE n > 1) AS n_repeated_refs,
         count(*) FILTER (WHERE answers > 1) AS n_conflicting_refs,
         count(*) FILTER (WHERE NOT known) AS n_unknown_refs, sum(placeholders) AS n_placeholder_rows,
         count(DISTINCT CASE WHEN known THEN item END) AS covered
  FROM refs GROUP BY run_id)
SELECT run_id, CAST(n_rows AS BIGINT) AS n_rows, n_refs, n_repeated_refs, n_conflicting_refs, n_unknown_refs,
       CAST(n_placeholder_rows AS BIGINT) AS n_placeholder_rows,
       (SELECT count(DISTINCT item_id) FROM test_items) - covered AS n_missing_items
FROM per_run
"""

RESUME_PENDING_ITEMS_SQL = f"""
SELECT item_id, question, option_a, option_b, option_c, option_d FROM test_items t
WHERE NOT EXISTS (SELECT 1 FROM checkpoints c WHERE c.run_id = {_RUN_OF_CHECKPOINTS}
                  AND c.item_ref = CAST(t.item_id AS VARCHAR))
"""

MERGE_CHECKPOINT_RESULTS_SQL = f"""
WITH {CHOSEN_REPLIES_SQL},
old AS (
  SELECT item_ref, answer, 'checkpoint' AS origin FROM (
    SELECT item_ref, answer, row_number() OVER (PARTITION BY item_ref ORDER BY saved_at DESC, ckpt_row DESC) AS rn
    FROM checkpoints WHERE run_id = {_RUN_OF_CHECKPOINTS}) WHERE rn = 1),
pending AS ({RESUME_PENDING_ITEMS_SQL}),
new AS (
  SELECT CAST(p.item_id AS VARCHAR) AS item_ref, coalesce(c.predicted, 'X') AS answer, 'new' AS origin
  FROM pending p LEFT JOIN chosen c ON c.item_id = p.item_id AND c.run_id = {_RUN_OF_CHECKPOINTS})
SELECT * FROM old UNION ALL SELECT * FROM new
"""

WRITE_DETAILS_AUDIT_SQL = f"""
WITH {CHOSEN_REPLIES_SQL}
SELECT k.item_id, t.question, k.answer AS expected, c.predicted,
       coalesce(c.predicted = k.answer, false) AS correct,
       CASE WHEN length(c.response) > 200 THEN substr(c.response, 1, 200) || '...' ELSE c.response END AS response
FROM answer_key k JOIN test_items t USING (item_id)
LEFT JOIN chosen c ON c.item_id = k.item_id AND c.run_id = {_RUN_OF_REPLIES}
"""

CHECK_SUBMISSION_FILES_SQL = """
WITH l AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) AS nth FROM submission_lines),
d AS (SELECT *, regexp_full_match(line, '[0-9]{1,18},[ABCD]') AS good FROM l WHERE nth > 1),
g AS (SELECT file_name, nth, split_part(line, ',', 1)::BIGINT AS id FROM d WHERE good),
o AS (SELECT *, lag(id) OVER (PARTITION BY file_name ORDER BY nth) AS before FROM g),
i AS (SELECT file_name, count(*) - count(DISTINCT id) AS n_repeats, count(*) FILTER (id < before) AS n_order_breaks,
             count(DISTINCT id) AS ids, min(id) AS low, max(id) AS high FROM o GROUP BY file_name),
n AS (SELECT file_name, count(*) FILTER (nth > 1) AS n_rows,
             bool_or(nth = 1 AND regexp_replace(line, '^\ufeff', '') = 'id,answer') AS header_ok FROM l GROUP BY file_name),
b AS (SELECT file_name, count(*) FILTER (NOT good) AS n_bad FROM d GROUP BY file_name),
r AS (SELECT file_name, header_ok, n_rows, coalesce(n_bad, 0) AS n_bad, coalesce(n_order_breaks, 0) AS n_order_breaks,
             coalesce(n_repeats, 0) AS n_repeats, n_rows = 0 OR coalesce(ids = n_rows AND low = 1 AND high = n_rows, false) AS ids_dense
      FROM n LEFT JOIN b USING (file_name) LEFT JOIN i USING (file_name))
SELECT *, header_ok AND ids_dense AND n_rows > 0 AND n_bad + n_order_breaks + n_repeats = 0 AS valid FROM r
"""


def trace_saved_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Trace every checkpointed answer to the reply it came from: the last one finished before it was saved.

    A resumed run skips saved items, so an answer made up for a failed call would never be corrected.
    ``status`` is 'bad_ref', 'no_reply', 'failed_call', 'differs' (from the reply's letter, or X) or 'confirmed'.
    """
    saved = read_table(spark, folder, "checkpoints").select("ckpt_row", "run_id", "item_ref", "answer", "saved_at")
    number = F.regexp_extract("item_ref", r"\A([0-9]{1,18})(\.0)?\z", 1)
    saved = saved.withColumn("item_id", F.when(number != "", number).cast("long"))
    replies = read_table(spark, folder, "replies").where("sample_no = 0").select(
        F.col("run_id").alias("_run"), F.col("item_id").alias("_item"), "finished_at", "attempt", "reply_id",
        F.col("error").isNotNull().alias("failed"), F.coalesce(first_letter("response"), F.lit("X")).alias("letter"))
    source = F.struct("finished_at", "attempt", (-F.col("reply_id")).alias("early"), "reply_id", "failed", "letter")
    earlier = (F.col("run_id") == F.col("_run")) & (F.col("item_id") == F.col("_item")) & (F.col("finished_at") <= F.col("saved_at"))
    traced = (saved.join(replies, earlier, "left").groupBy("ckpt_row", "run_id", "item_id", "answer")
                   .agg(F.max(F.when(F.col("reply_id").isNotNull(), source)).alias("source")))
    status = (F.when(F.col("item_id").isNull(), "bad_ref").when(F.col("source").isNull(), "no_reply")
               .when(F.col("source.failed"), "failed_call").when(F.col("answer") != F.col("source.letter"), "differs").otherwise("confirmed"))
    return traced.select("ckpt_row", "run_id", "item_id", F.col("source.reply_id").alias("reply_id"), status.alias("status"))


TRACE_SAVED_ANSWERS_SQL = """
WITH c AS (SELECT *, CASE WHEN regexp_full_match(item_ref, '[0-9]{1,18}(\\.0)?') THEN CAST(split_part(item_ref, '.', 1) AS BIGINT) END AS item
           FROM checkpoints),
s AS (SELECT ckpt_row, c.run_id, item, c.answer, r.reply_id, r.error, r.response
      FROM c LEFT JOIN replies r ON r.run_id = c.run_id AND r.item_id = item AND sample_no = 0 AND finished_at <= saved_at
      QUALIFY row_number() OVER (PARTITION BY ckpt_row ORDER BY finished_at DESC, attempt DESC, reply_id) = 1)
SELECT ckpt_row, run_id, item AS item_id, reply_id,
       CASE WHEN item IS NULL THEN 'bad_ref' WHEN reply_id IS NULL THEN 'no_reply' WHEN error IS NOT NULL THEN 'failed_call'
            WHEN answer <> coalesce(nullif(regexp_extract(upper(response), '[ABCD]', 0), ''), 'X') THEN 'differs' ELSE 'confirmed' END AS status
FROM s
"""
