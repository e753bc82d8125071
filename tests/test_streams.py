"""Streams equal their batch jobs across a stop and restart, whatever order input files arrive in."""

import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from mcqspark.functions.text import WHITESPACE
from mcqspark.operators import evaluate
from mcqspark.operators.generate import question_list
from mcqspark.plans import generation, streams
from mcqspark.streaming import monitor
from tests.compare import diff


def _split_table(src_folder, name, dest, parts, reverse=False):
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    os.makedirs(dest, exist_ok=True)
    return chunks


def _write(chunks, dest, name, start, stop):
    for i in range(start, stop):
        pq.write_table(chunks[i], os.path.join(dest, f"{name}_{i:03d}.parquet"))


def test_ingest_resumes_without_loss_or_repeats(spark, sf_mid, tmp_folder):
    src = os.path.join(tmp_folder, "src")
    chunks = _split_table(sf_mid, "gen_replies", src, 4)
    sink, ck = os.path.join(tmp_folder, "sink"), os.path.join(tmp_folder, "ck")
    _write(chunks, src, "gen_replies", 0, 2)
    streams.stream_ingest_generated(spark, src, sink=sink, checkpoint=ck)
    _write(chunks, src, "gen_replies", 2, 4)
    got = streams.stream_ingest_generated(spark, src, sink=sink, checkpoint=ck)
    want = generation.generate_question_bank(spark, sf_mid, bank_path=os.path.join(tmp_folder, "bank"))
    assert got.count() == want.count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_table_stored_as_a_folder_of_part_files(spark, sf_mid, tmp_folder):
    part_files = os.path.join(tmp_folder, "src", "gen_replies.parquet")
    chunks = _split_table(sf_mid, "gen_replies", part_files, 4)
    sink, ck = os.path.join(tmp_folder, "sink"), os.path.join(tmp_folder, "ck")
    _write(chunks, part_files, "part", 0, 1)
    assert streams.stream_ingest_generated(spark, os.path.dirname(part_files), sink=sink, checkpoint=ck).count() > 0
    _write(chunks, part_files, "part", 1, 4)
    got = streams.stream_ingest_generated(spark, os.path.dirname(part_files), sink=sink, checkpoint=ck)
    want = generation.generated_rows(spark.read.parquet(part_files))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))


def test_answer_counts_survive_restart(spark, sf_mid, tmp_folder):
    src = os.path.join(tmp_folder, "src")
    chunks = _split_table(sf_mid, "gen_replies", src, 3)
    sink, ck = os.path.join(tmp_folder, "counts"), os.path.join(tmp_folder, "ck")
    _write(chunks, src, "gen_replies", 0, 1)
    streams.stream_answer_counts(spark, src, sink=sink, checkpoint=ck)
    _write(chunks, src, "gen_replies", 1, 3)
    got = {r["answer"]: r["n"] for r in streams.stream_answer_counts(spark, src, sink=sink, checkpoint=ck).collect()}
    want = {r["answer"]: r["count"] for r in
            generation.generated_rows(spark.read.parquet(os.path.join(sf_mid, "gen_replies.parquet")))
            .groupBy("answer").count().collect()}
    assert got == want


def test_reply_upserts_match_batch_choice(spark, sf_mid, tmp_folder):
    src = os.path.join(tmp_folder, "src")
    chunks = _split_table(sf_mid, "replies", src, 4, reverse=True)
    table, ck = os.path.join(tmp_folder, "table"), os.path.join(tmp_folder, "ck")
    _write(chunks, src, "replies", 0, 2)
    streams.stream_extract_answers(spark, src, table=table, checkpoint=ck)
    _write(chunks, src, "replies", 2, 4)
    got = streams.stream_extract_answers(spark, src, table=table, checkpoint=ck)
    want = evaluate.run_predictions(spark.read.parquet(os.path.join(sf_mid, "replies.parquet"))) \
        .select("run_id", "item_id", "reply_id", "predicted")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


class _EchoBackend:
    """Made-up model: answers 'C' to every prompt."""

    def generate(self, prompts):
        return ["C" for _ in prompts]


def test_stream_inference_resumes(spark, sf_small, tmp_folder):
    src = os.path.join(tmp_folder, "src")
    chunks = _split_table(sf_small, "test_items", src, 3)
    store, ck = os.path.join(tmp_folder, "store"), os.path.join(tmp_folder, "ck")
    _write(chunks, src, "test_items", 0, 1)
    streams.stream_inference(spark, src, _EchoBackend, store=store, checkpoint=ck)
    _write(chunks, src, "test_items", 1, 3)
    got = streams.stream_inference(spark, src, _EchoBackend, store=store, checkpoint=ck)
    n = spark.read.parquet(os.path.join(sf_small, "test_items.parquet")).count()
    assert got.count() == n and got.select("item_id").distinct().count() == n


def test_late_and_repeated_replies_count_in_their_hour(spark, sf_mid, tmp_folder):
    src = os.path.join(tmp_folder, "src")
    chunks = _split_table(sf_mid, "replies", src, 4, reverse=True)
    table, ck = os.path.join(tmp_folder, "changes"), os.path.join(tmp_folder, "ck")
    _write(chunks, src, "replies", 0, 2)
    streams.stream_run_monitor(spark, src, table=table, checkpoint=ck, files_per_batch=1)
    _write(chunks, src, "replies", 2, 4)
    got = streams.stream_run_monitor(spark, src, table=table, checkpoint=ck, files_per_batch=1)
    assert diff(got, sf_mid, streams.STREAM_RUN_MONITOR_SQL) is None
    again = spark.read.parquet(table)
    assert sorted(monitor.current_hours(again.unionByName(again.where("batch = 1"))).collect()) == sorted(got.collect())


def intake_statuses(spark, folder):
    """The status of every element of every call, one after the other."""
    bank = {r.question.strip(WHITESPACE) for r in spark.read.parquet(f"{folder}/mcq_bank.parquet").collect() if r.question is not None}
    valid = {(r.call_id, r.item_no) for r in generation.generated_rows(spark.read.parquet(f"{folder}/gen_replies.parquet")).collect()}
    out, seen = {}, set()
    for call in sorted(spark.read.parquet(f"{folder}/gen_replies.parquet").select("call_id", question_list(F.col("body")).alias("items")).collect()):
        if not call["items"]:
            out[call.call_id, -1] = (None, "no_questions")
        for k, item in enumerate(call["items"] or []):
            text = item["題目"]
            key = (text or "").strip(WHITESPACE)
            status = ("invalid" if (call.call_id, k) not in valid else "in_bank" if key in bank else "repeat" if key in seen else "new")
            seen |= {key} if status == "new" else set()
            out[call.call_id, k] = (text, status)
    return out


def test_intake_settles_all_elements_in_any_order(spark, sf_mid, tmp_folder):
    src, out = os.path.join(tmp_folder, "src"), os.path.join(tmp_folder, "out")
    chunks = _split_table(sf_mid, "gen_replies", src, 3, reverse=True)
    shutil.copy(os.path.join(sf_mid, "mcq_bank.parquet"), src)
    _write(chunks, src, "gen_replies", 0, 1)
    streams.stream_bank_intake(spark, src, out)
    _write(chunks, src, "gen_replies", 1, 3)
    rows = streams.stream_bank_intake(spark, src, out).collect()
    want = intake_statuses(spark, sf_mid)
    assert len(rows) == len(want) and {(r.call_id, r.item_no): (r.question, r.status) for r in rows} == want
    added = [r.question.strip(WHITESPACE) for r in spark.read.parquet(f"{out}/additions").collect()]
    assert sorted(added) == sorted({q.strip(WHITESPACE) for q, status in want.values() if status == "new"})
    streams.stream_bank_intake(spark, src, out)
    assert spark.read.parquet(f"{out}/additions").count() == len(added)
