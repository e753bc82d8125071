"""Hand-traced vectors for cleaning, chains, rewards, examples, tokens and scoring.

Every input row here is made up for the test.
"""

import pytest
from pyspark.sql import functions as F
from mcqspark.functions import rewards as rw
from mcqspark.functions.extract import extract_letter
from mcqspark.plans import chains as chain_jobs
from mcqspark.functions.text import strip_ws
from mcqspark.operators import clean, evaluate, examples, sample, tokens


def test_repair_answers(spark):
    df = spark.createDataFrame([(1, "b"), (2, "選項C"), (3, "C or B"), (4, "Answer: C"), (5, "E"), (6, None)],
                               "row_id long, answer string")
    got = {r["row_id"]: (r["answer"], r["ambiguous"]) for r in clean.repair_answers(df).collect()}
    assert got == {1: ("B", False), 2: ("C", False), 3: ("B", True), 4: ("A", True)}


def test_short_text_measured_before_strip(spark):
    df = spark.createDataFrame([(1, "Which city?", "北京", "aaa", "bbb", "ccc"),
                                (2, "Which city?", " x ", "aaa", "bbb", "ccc")],
                               "row_id long, question string, option_a string, option_b string, "
                               "option_c string, option_d string")
    got = clean.drop_short_text(df).collect()
    assert [(r["row_id"], r["option_a"]) for r in got] == [(2, "x")]


def test_strip_unicode_whitespace(spark):
    df = spark.createDataFrame([("　\t a b \r\n ",)], "s string")
    assert df.select(strip_ws("s")).first()[0] == "a b"


def test_lenient_parser_reads_each_text_a_few_times(spark, sf_small):
    plan = chain_jobs.parse_chains_lenient(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_") <= 12


REWARD_CASES = [
    ("答案：A\n理由：根據資料", 1.0, 1.0, 1.0, 0.0),
    ("答案：B 可能如此", 1.0, 0.8, 0.9, 0.5),
    ("選擇B，因為這是唯一的", 0.5, 0.7, 0.7, -1.0),
    ("A", 0.5, 0.7, 0.7, 0.0),
    ("無法判斷", 0.5, 0.5, 0.5, 0.0),
]


def test_rewards(spark):
    df = spark.createDataFrame([(c[0],) for c in REWARD_CASES], "r string")
    x = extract_letter("r", "zh_loose")["letter"].isNotNull()
    got = df.select("r", rw.format_reward("r").alias("w1"), (rw.composite_tenths("r", x) / 10.0).alias("w2"),
                    (rw.composite_tenths("r", x, with_neutrality=True) / 10.0).alias("w2n"),
                    rw.neutrality("r")["score"].alias("w3")).collect()
    for row, case in zip(got, REWARD_CASES):
        assert (row["w1"], row["w2"], row["w2n"], row["w3"]) == pytest.approx(case[1:]), case[0]


def test_prompt_has_no_null_text(spark):
    df = spark.createDataFrame([("Q?", "a", None, "c", "d")],
                               "question string, option_a string, option_b string, option_c string, option_d string")
    p = df.select(examples.prompt().alias("p")).first()["p"]
    assert p == "Q?\n\nA. a\nB. \nC. c\nD. d\n\nAnswer:"
    assert "null" not in p and "nan" not in p


def test_preference_pair_letters(spark):
    df = spark.createDataFrame([(1, "A", "分析。重點。結論。", "q", "a", "b", "c", "d"),
                                (2, "C", "x", "q", "a", "b", "c", "d")],
                               "row_id long, answer string, reasoning string, question string, option_a string, "
                               "option_b string, option_c string, option_d string")
    full = examples.preference_pairs_full(df.filter("row_id = 1"))
    assert [r["rejected_letter"] for r in full.orderBy("pair_no").collect()] == ["B", "C"]
    assert full.first()["chosen"] == "答案：A\n理由：分析。"
    simple = examples.preference_pairs_simple(df.filter("row_id = 2")).first()
    assert simple["rejected"].startswith("A\nReasoning: ")


def test_token_truncation_and_labels(spark):
    df = spark.createDataFrame([([1, 2, 3], [8, 9])], "p array<int>, t array<int>")
    e = df.select(tokens.truncated_concat(F.col("p"), F.col("t"), 2, 1).alias("e")).first()["e"]
    assert e["input_ids"] == [1, 2, 8] and e["attention_mask"] == [1, 1, 1] and e["labels"] == [-100, -100, 8]


def test_balance_and_fraction(spark):
    df = spark.createDataFrame([(i, L) for i, L in enumerate("AAAAABBBCC")], "row_id long, answer string")
    got = sample.balance_classes(df).groupBy("answer").count().collect()
    assert sorted((r["answer"], r["count"]) for r in got) == [("A", 2), ("B", 2), ("C", 2)]
    five = spark.range(5).withColumnRenamed("id", "row_id")
    assert sample.sample_exact(five, fraction=0.5).count() == 2
    assert sample.sample_exact(five.limit(1), fraction=0.5).count() == 1


def test_accuracy_denominators(spark):
    key = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "D")], "item_id long, answer string")
    replies = spark.createDataFrame(
        [(10, "r", 1, 0, 1, "A", None), (11, "r", 2, 0, 1, "B", None), (12, "r", 3, 0, 1, "D", None),
         (13, "r", 4, 0, 1, None, "timeout")],
        "reply_id long, run_id string, item_id long, sample_no int, attempt int, response string, error string")
    row = evaluate.score_runs(replies, key).first()
    assert row["accuracy_all"] == pytest.approx(0.5)
    assert row["accuracy_answered"] == pytest.approx(2 / 3)


def test_best_checkpoints_starts_at_zero(spark):
    log = spark.createDataFrame([("r", 1, 0.0), ("r", 2, 0.6), ("r", 3, 0.6), ("r", 4, 0.5)],
                                "run_id string, step long, accuracy double")
    got = {r["step"]: (r["is_new_best"], r["is_best"]) for r in evaluate.best_checkpoints(log).collect()}
    assert got == {1: (False, False), 2: (True, True), 3: (False, False), 4: (False, False)}
