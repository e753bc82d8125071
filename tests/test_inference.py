"""Batch inference: retries, failure isolation, resume, and the judge (backends made up for the test)."""

import os

from mcqspark.operators import infer


class FlakyBackend:
    """Answers 'B' for every prompt; fails any batch that holds a prompt containing 'boom'."""

    def generate(self, prompts):
        if any("boom" in p for p in prompts):
            raise RuntimeError("made-up failure")
        return [" B " for _ in prompts]


def test_failures_are_isolated_and_keep_their_id(spark):
    df = spark.createDataFrame([(i, "boom" if i == 3 else f"q{i}") for i in range(8)],
                               "item_id long, prompt string").coalesce(1)
    out = {r["item_id"]: r for r in infer.generate_responses(df, FlakyBackend, batch_size=4, retries=2).collect()}
    assert len(out) == 8
    assert out[3]["response"] is None and "made-up failure" in out[3]["error"]
    assert all(out[i]["response"] == "B" and out[i]["error"] is None for i in out if i != 3)
    assert out[0]["attempts"] == 2 + 1 and out[5]["attempts"] == 1


def test_resume_skips_stored_ids(spark, tmp_folder):
    store = os.path.join(tmp_folder, "store")
    df = spark.createDataFrame([(i, f"q{i}") for i in range(6)], "item_id long, prompt string")
    infer.generate_resumable(spark, df.filter("item_id < 3"), FlakyBackend, store)
    res = infer.generate_resumable(spark, df, FlakyBackend, store)
    assert res.count() == 6
    assert infer.generate_resumable(spark, df, FlakyBackend, store).count() == 6


def test_judge_defaults(spark):
    df = spark.createDataFrame([(1, "something"), (2, "boom")], "reply_id long, response string")
    got = {r["reply_id"]: r["answer"] for r in infer.judge_answers(df, FlakyBackend, retries=1).collect()}
    assert got == {1: "B", 2: "X"}
