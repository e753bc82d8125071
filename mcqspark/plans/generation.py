"""Generated-question jobs: flatten generator replies into bank rows and report per call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mcqspark.operators import evaluate as ev
from mcqspark.operators import generate as gen
from mcqspark.plans.oracle_sql import CHOSEN_REPLIES_SQL
from mcqspark.session import materialize, scratch_dir
from mcqspark.sources import files
from mcqspark.sources.tables import read_table

GENERATED_COLUMNS = ["call_id", "item_no", "question", "option_a", "option_b", "option_c", "option_d",
                     "answer", "reasoning", "topic", "difficulty", "qtype"]


def generated_rows(replies: DataFrame) -> DataFrame:
    return gen.generated_questions(replies).select(*GENERATED_COLUMNS)


def generate_question_bank(spark: SparkSession, folder: str, bank_path: str | None = None) -> DataFrame:
    """Valid generated questions, appended to the bank CSV without a header."""
    rows = materialize(generated_rows(read_table(spark, folder, "gen_replies")), "generated_rows")
    path = bank_path or scratch_dir(spark, "generated_bank")
    files.write_bank_csv(rows.drop("call_id", "item_no"), path, mode="append", header=False)
    return rows


def generation_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per generator call: raw and valid question counts and answer shares before filtering."""
    return gen.batch_report(read_table(spark, folder, "gen_replies")).select(
        "call_id", "raw_count", "valid_count", "pct_a", "pct_b", "pct_c", "pct_d")


def generation_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """Per planned task of a cycle: calls made, valid questions received, and how many are missing.

    Valid questions follow the per-call batch report; the plan says how many are wanted. Topic,
    difficulty and type come from the calls and are null for a task that was never called.
    """
    task = ["cycle", "task_no"]
    received = (gen.batch_report(read_table(spark, folder, "gen_replies")).groupBy(*task)
                .agg(*[F.max(c).alias(c) for c in ("topic", "difficulty", "qtype")],
                     F.count(F.lit(1)).alias("n_calls"), F.sum("valid_count").alias("n_valid")))
    missing = F.greatest(F.col("questions_wanted") - F.col("n_valid"), F.lit(0)).cast("bigint")
    return (read_table(spark, folder, "gen_plan").select(*task, "questions_wanted").join(received, task, "left")
            .fillna(0, ["n_calls", "n_valid"])
            .select(*task, "topic", "difficulty", "qtype", "questions_wanted", "n_calls", "n_valid",
                    missing.alias("shortfall")))


def plan_next_cycle(spark: SparkSession, folder: str, questions_per_task: int = 3) -> DataFrame:
    """Share the next cycle's questions among the generator's tasks according to where runs answer wrongly.

    A task is a combination of a topic, a difficulty and a question type that generator calls have used.
    The cycle has ``questions_per_task`` questions per task on average. Each task gets the whole part of its share in
    all wrong or missing answers; what is left goes to the largest fractions, ties in the tasks' order.
    """
    calls, items, key, replies = (read_table(spark, folder, t) for t in ("gen_replies", "test_items", "answer_key", "replies"))
    task = ["topic", "difficulty", "qtype"]
    topics, levels, kinds = (calls.select(c).distinct() for c in task)
    per_run = ev.accuracy_by(replies, ev.labelled_items(key, items, task).where(" and ".join(f"{c} is not null" for c in task)), task)
    wrong = per_run.groupBy(*task).agg(F.sum("n").alias("n_answers"), F.sum(F.col("n") - F.col("n_correct")).alias("n_wrong"))
    # Tasks are few: the values that the generator's own settings list.
    tasks = topics.crossJoin(levels).crossJoin(kinds).join(wrong, task, "left").fillna(0, ["n_answers", "n_wrong"])
    everything = Window.partitionBy()
    tasks = (tasks.withColumn("_all", F.sum("n_wrong").over(everything))
                  .withColumn("_weight", F.when(F.col("_all") == 0, 1).otherwise(F.col("n_wrong")).cast("decimal(20,0)"))
                  .withColumn("_questions", F.count("*").over(everything) * questions_per_task)
                  .withColumn("_share", F.col("_weight") * F.col("_questions")).withColumn("_of", F.sum("_weight").over(everything))
                  .withColumn("_whole", F.expr("_share div _of")).withColumn("_part", F.expr("_share % _of")))
    nth = F.row_number().over(everything.orderBy(F.desc("_part"), *task))
    more = (nth <= F.col("_questions") - F.sum("_whole").over(everything)).cast("long")
    return tasks.select(*task, "n_answers", "n_wrong", (F.col("_whole") + more).alias("questions_wanted"))


# Answer-letter mix the generator is asked for by default.
DEFAULT_TARGET_MIX = {"A": 0.25, "B": 0.25, "C": 0.25, "D": 0.25}


def generation_prompts(spark: SparkSession, folder: str, target_mix: dict[str, float] | None = None) -> DataFrame:
    """The generation prompt for every task of the grid, with the answer-mix guidance."""
    grid = generation_grid(spark, folder)
    return gen.generation_prompts(grid, target_mix or DEFAULT_TARGET_MIX)


def generation_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The task grid the generator works through, rebuilt from the dimensions seen in its calls."""
    return gen.grid_from_calls(read_table(spark, folder, "gen_replies"))


_ITEM_TYPE = "{" + ", ".join(f'"{f}": "VARCHAR"' for f in gen.ITEM_FIELDS) + "}"

_ITEMS_SQL = f"""
calls AS (
  SELECT *,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.choices[0].message.content') END AS content
  FROM gen_replies),
lists AS (
  SELECT *, coalesce(CASE WHEN json_valid(content) THEN json_extract(content, '$.questions') END,
                     CASE WHEN json_valid(body) THEN json_extract(body, '$.questions') END) AS qs
  FROM calls),
items AS (
  SELECT call_id, topic, difficulty, qtype, CAST(i - 1 AS INTEGER) AS item_no,
         json_transform(json_extract(qs, '$[' || (i - 1) || ']'), '{_ITEM_TYPE}') AS it
  FROM lists, range(1, CAST(coalesce(json_array_length(qs), 0) AS BIGINT) + 1) r(i)
  WHERE json_type(qs) = 'ARRAY')"""

_VALID_SQL = " AND ".join(f"coalesce(it.\"{f}\", '') <> ''" for f in gen.ITEM_FIELDS) + \
    " AND it.\"正確答案\" IN ('A', 'B', 'C', 'D')"

GENERATE_QUESTION_BANK_SQL = f"""
WITH {_ITEMS_SQL}
SELECT call_id, item_no, {", ".join(f'it."{f}" AS {o}' for f, o in zip(gen.ITEM_FIELDS, gen.OUTPUT_FIELDS))},
       topic, difficulty, qtype
FROM items WHERE {_VALID_SQL}
"""

GENERATION_BATCH_REPORT_SQL = f"""
WITH {_ITEMS_SQL},
agg AS (SELECT call_id, count(*) AS raw_count, count(*) FILTER (WHERE {_VALID_SQL}) AS valid_count,
               {", ".join(f"count(*) FILTER (WHERE it.\"正確答案\" = '{L}') AS n_{L.lower()}" for L in "ABCD")}
        FROM items GROUP BY call_id)
SELECT g.call_id, CAST(coalesce(raw_count, 0) AS INTEGER) AS raw_count,
       CAST(coalesce(valid_count, 0) AS INTEGER) AS valid_count,
       {", ".join(f"CAST(coalesce(round(CAST(100 * n_{L} AS DECIMAL(20, 6)) / raw_count, 0), 0) AS INTEGER) AS pct_{L}" for L in "abcd")}
FROM gen_replies g LEFT JOIN agg USING (call_id)
"""

GENERATION_SHORTFALL_SQL = f"""
WITH br AS ({GENERATION_BATCH_REPORT_SQL}),
g AS (SELECT cycle, task_no, max(topic) AS topic, max(difficulty) AS difficulty, max(qtype) AS qtype,
             count(*) AS n_calls, sum(valid_count) AS n_valid FROM gen_replies JOIN br USING (call_id) GROUP BY ALL)
SELECT cycle, task_no, topic, difficulty, qtype, questions_wanted, coalesce(n_calls, 0) AS n_calls,
       coalesce(n_valid, 0)::BIGINT AS n_valid, greatest(questions_wanted - coalesce(n_valid, 0), 0)::BIGINT AS shortfall
FROM gen_plan LEFT JOIN g USING (cycle, task_no)
"""

PLAN_NEXT_CYCLE_SQL = f"""
WITH {CHOSEN_REPLIES_SQL},
a AS (SELECT topic, difficulty, qtype, count(*) AS n_answers,
             count(*) FILTER (WHERE predicted IS DISTINCT FROM answer) AS n_wrong
      FROM answer_key JOIN test_items USING (item_id) CROSS JOIN (SELECT DISTINCT run_id FROM replies) r
      LEFT JOIN chosen USING (run_id, item_id) GROUP BY ALL),
t AS (SELECT topic, difficulty, qtype, coalesce(n_answers, 0) AS n_answers, coalesce(n_wrong, 0) AS n_wrong
      FROM (SELECT DISTINCT topic FROM gen_replies) CROSS JOIN (SELECT DISTINCT difficulty FROM gen_replies)
      CROSS JOIN (SELECT DISTINCT qtype FROM gen_replies) LEFT JOIN a USING (topic, difficulty, qtype)),
w AS (SELECT *, CASE WHEN sum(n_wrong) OVER () = 0 THEN 1 ELSE n_wrong END AS weight, 3 * count(*) OVER () AS questions FROM t),
s AS (SELECT *, CAST(weight * questions // sum(weight) OVER () AS BIGINT) AS base, weight * questions % sum(weight) OVER () AS part FROM w),
r AS (SELECT *, row_number() OVER (ORDER BY part DESC, topic, difficulty, qtype) AS nth, sum(base) OVER () AS given FROM s)
SELECT topic, difficulty, qtype, n_answers, n_wrong, base + CASE WHEN nth <= questions - given THEN 1 ELSE 0 END AS questions_wanted
FROM r
"""
