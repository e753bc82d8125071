"""Properties and brute-force checks for jobs whose output is not fixed by SQL."""

import json
import os
import random
import xml.etree.ElementTree as ET

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mcqspark.operators import sample, tokens
from mcqspark.operators.common import ordered_position
from mcqspark.plans import bank, chains, datasets, evaluation, generation, sampling
from mcqspark.sources import files
from mcqspark.sources.tables import read_table


def test_ranks_do_not_depend_on_partitioning(spark, sf_mid):
    b = read_table(spark, sf_mid, "mcq_bank").select("row_id")
    one = {r["row_id"]: r["position"] for r in sample.shuffle_rows(b.repartition(1)).collect()}
    many = {r["row_id"]: r["position"] for r in sample.shuffle_rows(b.repartition(13)).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(1, len(one) + 1))


def test_splits_are_exact_disjoint_and_complete(spark, sf_mid):
    out = sampling.split_train_test(spark, sf_mid).toPandas()
    n = len(out)
    assert out["row_id"].is_unique
    assert (out["split"] == "test").sum() == -(-n // 10)
    strat = sampling.split_stratified(spark, sf_mid).toPandas()
    counts = strat.groupby(["answer", "split"]).size().unstack(fill_value=0)
    assert counts["test"].sum() == -(-len(strat) // 10)
    share = counts["test"] / counts.sum(axis=1)
    assert (share.max() - share.min()) < 0.02


def test_mix_sources_exact_proportions(spark, sf_mid):
    got = sampling.mix_sources(spark, sf_mid).groupBy("source").count().toPandas().set_index("source")["count"]
    total = got.sum()
    assert got["reasoning"] * 10 >= 7 * total - 10 and got["held_out"] * 10 <= total + 10


def _brute_near_duplicates(df: pd.DataFrame, t: float = 0.8) -> set:
    def sh(q):
        q = q.strip()
        return {q} if len(q) < 3 else {q[i:i + 3] for i in range(len(q) - 2)}
    rows = [(r.row_id, sh(r.question), (r.quality is None or pd.isna(r.quality),
             -(0.0 if r.quality is None or pd.isna(r.quality) else r.quality), r.row_id))
            for r in df.itertuples()]
    dropped = set()
    for a_id, a, ka in rows:
        for b_id, b, kb in rows:
            if ka < kb and len(a & b) / len(a | b) >= t:
                dropped.add(b_id)
    return dropped


def _py_chain_reason(text):
    try:
        root = ET.fromstring(f"<root>{text}</root>")
    except ET.ParseError:
        return "not_xml"
    kids = {c.tag: c for c in root}
    if any(t not in kids for t in ["question", "think", "reasoning", "reflection", "adjustment", "output"]):
        return "missing_tag"
    return None if (kids["output"].text or "") in {"A", "B", "C", "D"} else "bad_output"


def test_validate_chains_vectors_and_table(spark, sf_small):
    # made-up chains: valid, unescaped ampersand, unclosed tag, padded output, early closing root, tags in another case
    good = "".join(f"<{t}>x</{t}>" for t in ["question", "think", "reasoning", "reflection", "adjustment"])
    df = spark.createDataFrame([(1, good + "<output>C</output>"), (2, good + "<output>C & D</output>"),
                                (3, good + "<output>C"), (4, good + "<output> C</output>"), (5, "<think>x</think>"),
                                (6, good + "<output>C</output></root><b>&"), (7, good.replace("think", "Think") + "<output>C</output>"),
                                (8, good + "<Output>x</Output><output>C</output>"), (9, good + "<output>C</Output>")],
                               "row_id long, reasoning string")
    from mcqspark.operators.chains import validate_chains
    got = {r["row_id"]: r["reason"] for r in validate_chains(df).collect()}
    assert got == {1: None, 2: "not_xml", 3: "not_xml", 4: "bad_output", 5: "missing_tag", 6: "not_xml", 7: "missing_tag",
                   8: None, 9: "not_xml"}
    table = chains.validate_chains(spark, sf_small).toPandas().set_index("row_id")["reason"]
    src = read_table(spark, sf_small, "mcq_bank").filter("reasoning is not null").toPandas()
    for r in src.itertuples():
        want = _py_chain_reason(r.reasoning)
        assert (None if pd.isna(table[r.row_id]) else table[r.row_id]) == want


def test_audit_json_lines(spark):
    # made-up option-record lines covering each failure
    lines = ['{"question":"q","options":["A) a"],"answer":"A"}', '   ', None, '{"question":"q"', '{"a":1} x',
             '[1]', '{"question":"q","options":[]}', '{"question":"q","options":[],"answer":"a"}',
             ' {"question":"q","options":[],"answer":"D"} ']
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = [r["reason"] for r in files.audit_json_lines(df).orderBy("line_id").collect()]
    assert got == [None, "empty", "empty", "bad_json", "bad_json", "bad_json", "missing_field", "bad_answer", None]


def test_generated_questions_match_python(spark, sf_mid):
    replies = read_table(spark, sf_mid, "gen_replies").toPandas()
    fields = ["題目", "選項A", "選項B", "選項C", "選項D", "正確答案", "推理正確答案"]
    want = set()
    for r in replies.itertuples():
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        qs = None
        try:
            content = body["choices"][0]["message"]["content"]
            if isinstance(content, str):
                content = json.loads(content)
            qs = content.get("questions")
        except (KeyError, IndexError, TypeError, ValueError, AttributeError):
            qs = None
        if qs is None and isinstance(body, dict):
            qs = body.get("questions")
        if not isinstance(qs, list):
            continue
        for i, it in enumerate(qs):
            if isinstance(it, dict) and all(isinstance(it.get(f), str) and it.get(f) for f in fields) \
                    and it["正確答案"] in {"A", "B", "C", "D"}:
                want.add((r.call_id, i))
    got = {(x["call_id"], x["item_no"]) for x in generation.generate_question_bank(spark, sf_mid).collect()}
    assert got == want


def test_bank_csv_round_trip_odd_text(spark, tmp_folder):
    # made-up rows with separators, quotes, line breaks, padding, Chinese text and NA words
    rows = [(1, 'a,b "q"\r\nline', "  padded  ", "中文，選項", "N/A", ""), (2, None, "\ttab\t", "x", "NULL", " ")]
    df = spark.createDataFrame(rows, "row_id long, question string, option_a string, option_b string, "
                                     "answer string, reasoning string")
    for sep, bom in ((",", False), ("\t", True)):
        path = os.path.join(tmp_folder, f"bank{sep == ','}")
        files.write_bank_csv(df, path, sep=sep, bom=bom)
        back = {r["row_id"]: r for r in files.read_bank_csv(spark, path, schema=df.schema, sep=sep).collect()}
        assert back[1]["question"] == 'a,b "q"\r\nline' and back[1]["option_a"] == "  padded  "
        assert back[1]["option_b"] == "中文，選項" and back[1]["answer"] is None and back[1]["reasoning"] is None
        assert back[2]["question"] is None and back[2]["option_a"] == "\ttab\t" and back[2]["reasoning"] == " "


def test_tsv_bom_keeps_first_column_name(spark, sf_small):
    out = datasets.bank_tsv_roundtrip(spark, sf_small)
    assert out.columns[0] == "row_id"


def test_length_batches_invariants(spark, sf_small):
    out = datasets.length_batches(spark, sf_small).toPandas()
    n = len(out)
    sizes = out.groupby("batch_no").size()
    assert len(sizes) == -(-n // 8) and (sizes == 8).sum() >= len(sizes) - 1
    for r in out.itertuples():
        assert len(r.input_ids) == len(r.attention_mask) == len(r.labels) == r.padded_len
        assert r.padded_len % 8 == 0
    assert tokens.IGNORE_INDEX == -100


@pytest.mark.parametrize("batch_size", [3, 5, 13])
def test_length_batches_pad_to_each_batch_longest(spark, sf_mid, batch_size):
    toks = datasets.tokenize_examples(spark, sf_mid)
    out = tokens.length_batches(toks, batch_size).select(
        "row_id", "batch_no", "padded_len", F.size("input_ids").alias("n")).toPandas()
    m = out.merge(toks.select("row_id", F.size("input_ids").alias("l")).toPandas(), on="row_id")
    longest = m.groupby("batch_no")["l"].transform("max")
    assert (m["padded_len"] == -(-longest // 8) * 8).all() and (m["n"] == m["padded_len"]).all()
    sizes = m.groupby("batch_no").size().sort_index()
    assert list(sizes.index) == list(range(len(sizes))) and (sizes.iloc[:-1] == batch_size).all()


def test_clean_job_reports_a_low_yield_and_keeps_the_rows(spark, sf_mid, tmp_folder):
    out = os.path.join(tmp_folder, "clean")
    for share, failed in ((0.99, True), (0.01, False)):
        kept = bank.clean_question_bank(spark, sf_mid, out=f"{out}{failed}", min_retention=share)
        assert spark.read.parquet(f"{out}{failed}/status").first()["failed"] is failed
        assert kept.count() == spark.read.parquet(f"{out}{failed}/bank").count() > 0
        assert spark.read.parquet(f"{out}{failed}/report").count() == 7


def test_ordered_position_matches_row_number_under_skew(spark):
    # one group holds 70% of the rows; the order column has ties broken by id
    df = spark.range(0, 50000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise((F.col("id") % 37).cast("string")).alias("g"),
        (F.col("id") * 7919 % 1009).alias("o"), F.col("id"))
    got = ordered_position(df, ["g"], ["o", "id"], partitions=12)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy("o", "id")))
    assert got.count() == 50000
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _brute_eval_trends(log: pd.DataFrame) -> dict:
    out = {}
    for run, g in log.groupby("run_id"):
        latest = g.sort_values("logged_at").groupby("step").tail(1).sort_values("step")
        dist = latest.iloc[-1]["distribution"]
        out[run] = (len(latest), int(latest.iloc[0]["step"]), int(latest.iloc[-1]["step"]),
                    latest.iloc[0]["accuracy"], latest.iloc[-1]["accuracy"], latest["eval_loss"].min(),
                    None if dist is None else dict(dist))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_eval_log_trends_match_pandas(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    log = read_table(spark, folder, "eval_log").toPandas()
    want = _brute_eval_trends(log)
    got = {r["run_id"]: (r["n_evals"], r["first_step"], r["last_step"], r["first_acc"], r["last_acc"],
                         r["min_loss"], None if r["last_distribution"] is None else dict(r["last_distribution"]))
           for r in evaluation.eval_log_trends(spark, folder).collect()}
    assert got.keys() == want.keys()
    for run, w in want.items():
        g = got[run]
        assert g[:3] == w[:3] and g[6] == w[6]
        for a, b in zip(g[3:6], w[3:6]):
            assert (a is None and (b is None or pd.isna(b))) or abs(a - b) < 1e-12


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_generation_grid_is_the_full_product(spark, folder_name):
    import itertools
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    calls = read_table(spark, folder, "gen_replies").toPandas()
    dims = [sorted(calls[c].dropna().unique()) for c in ("topic", "difficulty", "qtype")]
    cycles = range(int(calls["cycle"].max()) + 1)
    want = [(c * len(dims[0]) * len(dims[1]) * len(dims[2]) + i, c, i, t, d, q)
            for c in cycles for i, (t, d, q) in enumerate(itertools.product(*dims))]
    got = [tuple(r) for r in generation.generation_grid(spark, folder)
           .select("task_id", "cycle", "task_no", "topic", "difficulty", "qtype").orderBy("task_id").collect()]
    assert got == want


def test_reasoning_set_is_balanced_split_and_expanded(spark, sf_mid, tmp_folder):
    out = datasets.build_reasoning_sft_set(spark, sf_mid, out=os.path.join(tmp_folder, "set")).toPandas()
    bank_rows = read_table(spark, sf_mid, "mcq_bank").select("row_id", "question", "answer").toPandas()
    src = bank_rows.set_index("row_id").loc[out["row_id"].unique()]
    # one row per question, every letter equally often
    assert src["question"].is_unique
    counts = src["answer"].value_counts()
    assert set(counts.index) <= {"A", "B", "C", "D"} and counts.nunique() == 1
    # each question sits in one split, with ceil(10%) of the questions in test
    splits = out.groupby("row_id")["split"].nunique()
    assert (splits == 1).all()
    n = len(src)
    assert (out.drop_duplicates("row_id")["split"] == "test").sum() == -(-n // 10)
    # mixed mode: letter-only examples and reasoning examples, every target closed
    assert set(out["variant"]) >= {"simple"}
    assert out["target_text"].str.endswith("<|im_end|>").all()
    assert out["prompt_text"].str.startswith("<|im_start|>system").all()


def test_stratified_split_falls_back_when_a_label_is_too_small(spark):
    # made-up labels: ten A rows and a single B row, too few to stratify
    df = spark.createDataFrame([(i, "A") for i in range(1, 11)] + [(11, "B")], "row_id long, answer string")
    strat = {r["row_id"]: r["split"] for r in sample.split_stratified(df, test_size=0.1).collect()}
    plain = {r["row_id"]: r["split"] for r in sample.split_random(df, test_size=0.1).collect()}
    assert strat == plain and sum(v == "test" for v in strat.values()) == 2


def test_file_order_index_is_dense_across_split_files(spark, tmp_folder):
    sizes = [500, 37, 1200]
    for i, n in enumerate(sizes):
        with open(os.path.join(tmp_folder, f"f{i}.csv"), "w") as f:
            f.write("a,b\n")
            f.writelines(f"{i},{j}\n" for j in range(n))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        df = spark.read.option("header", True).csv(tmp_folder)
        assert df.rdd.getNumPartitions() > len(sizes)
        got = [tuple(r) for r in files.with_file_order(df).select("row_idx", "a", "b").orderBy("row_idx").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = [(k + 1, str(i), str(j)) for k, (i, j) in enumerate((i, j) for i, n in enumerate(sizes) for j in range(n))]
    assert got == want


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_run_latency_matches_exact_statistics(spark, folder_name):
    import math
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    r = read_table(spark, folder, "replies").toPandas()
    r["lat"] = (r["finished_at"] - r["started_at"]).dt.total_seconds()
    got = {(row["run_id"], row["model"]): row for row in evaluation.run_latency(spark, folder).collect()}
    groups = r.groupby(["run_id", "model"], dropna=False)
    assert len(got) == groups.ngroups
    for (run, model), g in groups:
        row = got[(run, None if pd.isna(model) else model)]
        lat = sorted(g["lat"].dropna())
        assert row["n_replies"] == len(g) and row["n_errors"] == g["error"].notna().sum()
        assert math.isclose(row["mean_latency_s"], sum(lat) / len(lat), rel_tol=1e-9)
        for q, name in [(0.5, "p50_latency_s"), (0.9, "p90_latency_s"), (0.99, "p99_latency_s")]:
            # the value sits within the sketch's rank error (n / 10000, at least one) of rank q * n
            k = math.ceil(q * len(lat))
            assert lat[max(k - 2, 0)] <= row[name] <= lat[min(k, len(lat) - 1)]
        span = (g["finished_at"].max() - g["started_at"].min()).total_seconds()
        assert math.isclose(row["span_s"], span, rel_tol=1e-9)


def _shingle_set(text, n=3):
    return {text} if len(text) < n else {text[i:i + n] for i in range(len(text) - n + 1)}


def _made_up_words(rng, n):
    """Made-up words of few syllables, so that unrelated texts share most of their shingles."""
    return " ".join("".join(rng.choice("bdfklmnprstv") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(n))


class FewTexts(tokens.CodepointTokenizer):
    """Refuses large batches, whose ids would fill a worker's memory."""

    def encode_batch(self, texts):
        assert len(texts) <= 500
        return super().encode_batch(texts)


def _check_python_stages(df):
    assert df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_pairs_are_tokenised_a_few_at_a_time(spark):
    texts = [(k, "p" * (k % 7), "選" * (k % 5), None if k % 3 else "r") for k in range(3000)]
    df = tokens.tokenize_pairs(spark.createDataFrame(texts, "k long, prompt string, chosen string, rejected string").coalesce(1), FewTexts, 4)
    _check_python_stages(df)
    for r in df.collect():
        for c in ("prompt", "chosen", "rejected"):
            ids = [ord(x) for x in (r[c] or "")[:4]]
            assert r[f"{c}_ids"] == ids and r[f"{c}_mask"] == [1] * len(ids)


def test_examples_are_tokenised_a_few_at_a_time(spark):
    texts = [(k, "p" * (k % 7), "選" * (k % 5)) for k in range(3000)]
    df = tokens.tokenize_examples(spark.createDataFrame(texts, "k long, prompt_text string, target_text string").coalesce(1), FewTexts, 4, 2)
    _check_python_stages(df)
    for r in df.collect():
        prompt, target = ([ord(x) for x in t] for t in (r.prompt_text[:4], r.target_text[:2]))
        assert r.input_ids == prompt + target and r.labels == [-100] * len(prompt) + target
