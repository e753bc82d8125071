"""Files that jobs write beside the rows they return, and strict reading of JSON and XML."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from mcqspark.operators import chains, clean, evaluate, generate, submission
from mcqspark.plans import evaluation, generation, rewards
from mcqspark.plans import submission as jobs
from mcqspark.sources import files


def test_model_validation_writes_details_and_counts(spark, sf_mid, tmp_folder):
    scores = {r.run_id: r for r in evaluation.validate_model_run(spark, sf_mid, out=f"{tmp_folder}/run").collect()}
    details = spark.read.parquet(f"{tmp_folder}/run/details")
    for r in details.groupBy("run_id").agg(F.count("predicted").alias("n"), F.count_if("correct").alias("right")).collect():
        assert (r.n, r.right) == (scores[r.run_id].n_predicted, scores[r.run_id].n_correct)
    confusion = spark.read.parquet(f"{tmp_folder}/run/confusion").groupBy("run_id").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("expected") == F.col("predicted"), F.col("n"))).alias("right")).collect()
    assert {r.run_id: (r.n, r.right) for r in confusion} == {k: (r.n_labelled, r.n_correct) for k, r in scores.items()}
    assert spark.read.parquet(f"{tmp_folder}/run/distribution").select("letter").distinct().count() == 5


def test_results_are_appended_to_the_store(spark, sf_mid, tmp_folder):
    store = f"{tmp_folder}/store"
    first = jobs.merge_checkpoint_results(spark, sf_mid, store=store).collect()
    before = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{store}/*.parquet")}
    again = jobs.merge_checkpoint_results(spark, sf_mid, store=store).collect()
    assert sorted(first) == sorted(again) and {r.origin for r in first} == {"checkpoint", "new"}
    assert before.items() <= {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{store}/*.parquet")}.items()


def test_an_overlong_item_reference_names_no_item(spark):
    saved = spark.createDataFrame([("r", "9" * 24, "A", 1, 1), ("r", "7.0", "B", 2, 2)],
                                  "run_id string, item_ref string, answer string, ckpt_row long, saved_at long")
    items = spark.createDataFrame([(7,)], "item_id long")
    assert submission.checkpoint_audit(saved, items).first().n_unknown_refs == 1
    assert {r.answer for r in submission.checkpoint_predictions(saved, "r").where("item_id = 7").collect()} == {"B"}


def test_submission_file_is_one_sorted_csv(spark, tmp_folder):
    rows = spark.createDataFrame([(k, "ABCD"[k % 4]) for k in range(300, 0, -1)], "id long, answer string").repartition(7)
    files.write_submission(rows, f"{tmp_folder}/sub")
    (path,) = glob.glob(f"{tmp_folder}/sub/part-*")
    lines = open(path, encoding="utf-8").read().split()
    assert lines == ["ID,answer"] + [f"{k},{'ABCD'[k % 4]}" for k in range(1, 301)]
    with pytest.raises(Exception, match="already exists"):
        files.write_submission(rows, f"{tmp_folder}/sub")


def test_details_file_starts_with_a_byte_order_mark(spark, tmp_folder):
    files.write_details(spark.createDataFrame([(1, None, "略")], "item_id int, predicted string, question string"), f"{tmp_folder}/d")
    (path,) = glob.glob(f"{tmp_folder}/d/part-*")
    assert open(path, "rb").read().startswith("\ufeffitem_id".encode())


def test_a_missing_column_is_reported(spark):
    with pytest.raises(ValueError, match="option_d"):
        clean.resolve_columns(spark.createDataFrame([("q", "a", "b", "c")], "question string, option_a string, option_b string, option_c string"))


def test_first_errors_of_each_run(spark):
    """Made up: run x misses items 1 and 3, run y answers only item 2, and wrongly."""
    replies = spark.createDataFrame([(1, "x", 2, "B"), (2, "x", 4, "A"), (3, "y", 2, "C")],
                                    "reply_id long, run_id string, item_id long, response string")
    replies = replies.selectExpr("*", "cast(null as string) error", "0 sample_no", "1 attempt")
    labelled = spark.createDataFrame([(k, "B", f"q{k}") for k in range(1, 5)], "item_id long, expected string, question string")
    got = sorted(tuple(r) for r in evaluate.error_examples(replies, labelled, k=3).collect())
    assert got == [("x", 1, 1, "B", None, "q1", None), ("x", 2, 3, "B", None, "q3", None), ("x", 3, 4, "B", "A", "q4", "A"),
                   ("y", 1, 1, "B", None, "q1", None), ("y", 2, 2, "B", "C", "q2", "C"), ("y", 3, 3, "B", None, "q3", None)]


def test_generated_questions_are_read_strictly(spark):
    """Made up: bodies with one fault each."""
    good = {f: "x" for f in generate.ITEM_FIELDS} | {"正確答案": "A"}

    def body(*items):
        return json.dumps({"questions": items}, ensure_ascii=False)

    bodies = {"good": body(good), "number": body(good | {"題目": 5}), "object": body(good | {"題目": {"a": "b"}}),
              "null": body(good | {"題目": None}), "trailing": body(good) + " x", "two": body(good) + "," + body(good),
              "element": body("text", good, 3), "repeated": body(good)[:-1] + ', "id": 1, "id": 2}',
              "nested": json.dumps({"choices": [{"message": {"content": body(good, good)}}]})}
    rows = spark.createDataFrame(list(bodies.items()), "name string, body string")
    report = {r.name: (r.raw_count, r.valid_count) for r in generate.batch_report(rows).collect()}
    assert report == {"good": (1, 1), "number": (1, 0), "object": (1, 0), "null": (1, 0), "trailing": (0, 0), "two": (0, 0),
                      "element": (3, 1), "repeated": (1, 1), "nested": (2, 2)}
    kept = generate.generated_questions(rows).select("name", "item_no").collect()
    assert sorted(map(tuple, kept)) == [("element", 1), ("good", 0), ("nested", 0), ("nested", 1), ("repeated", 0)]


def test_chain_problems(spark):
    """Made up: a valid chain and one fault each."""
    tags = "".join(f"<{t}>x</{t}>" for t in ("question", "think", "reasoning", "reflection", "adjustment"))
    cases = {tags + "<output>B</output>": None, tags + "<output>B</output><output>x</output>": None,
             tags + "<output>x</output><output>B</output>": "bad_output", tags + "<output> B</output>": "bad_output",
             tags + "<output/>": "bad_output", tags: "missing_tag", "plain": "missing_tag", "": "missing_tag",
             f"<a>{tags}<output>B</output></a>": "missing_tag", tags + "<output>B</output> a & b": "not_xml",
             tags + "<output>B": "not_xml"}
    df = spark.createDataFrame([(c,) for c in cases], "reasoning string")
    checked = chains.validate_chains(df)
    assert {r.reasoning: r.reason for r in checked.collect()} == cases
    assert "Python" not in checked._jdf.queryExecution().toString()


def shuffled_columns(plan) -> str:
    """What all exchanges of an executed plan send on."""
    own = plan.output().toString() if plan.nodeName() == "Exchange" else ""
    children = plan.children()
    return own + "".join(shuffled_columns(children.apply(k)) for k in range(children.size()))


@pytest.mark.parametrize("module,job", [(evaluation, "extraction_report"), (jobs, "final_submission_cascade"), (rewards, "group_advantage")])
def test_reply_texts_are_not_shuffled(spark, sf_small, monkeypatch, module, job):
    """Texts are judged where they are read; only letters and scores go on."""
    written = []
    monkeypatch.setattr(jobs, "materialize", lambda df, name: written.append(df) or df)
    result = getattr(module, job)(spark, sf_small)
    columns = shuffled_columns((written or [result])[0]._jdf.queryExecution().executedPlan().initialPlan())
    assert "run_id" in columns and "response" not in columns


def test_generation_prompts_cover_the_grid(spark, sf_small):
    grid = generation.generation_grid(spark, sf_small).count()
    prompts = generation.generation_prompts(spark, sf_small, {"A": 0.4, "B": 0.2, "C": 0.2, "D": 0.2}).collect()
    assert len(prompts) == grid > 0
    assert all(r.topic in r.prompt and r.difficulty in r.prompt and r.qtype in r.prompt and "40" in r.prompt for r in prompts)


def test_final_submission_fills_gaps(spark, sf_small):
    rows = jobs.final_submission_cascade(spark, sf_small).collect()
    items = {r.item_id for r in spark.read.parquet(f"{sf_small}/test_items.parquet").collect()}
    assert items <= {r.item_id for r in rows} and len({r.item_id for r in rows}) == len(rows)
    assert all((r.rule == "NO_REPLY") == (r.filled and r.answer == "X") for r in rows)
    assert all(r.answer in "ABCDX" for r in rows)
