"""The mixed training set, its batches and the curated bank, row by row against plain Python."""

import math
import os
import re
import xml.etree.ElementTree as ET

import pytest
from mcqspark.functions.text import WHITESPACE
from mcqspark.plans import curation, datasets
from mcqspark.plans import rewards as reward_jobs


@pytest.fixture(scope="module")
def bank_rows(spark, sf_small):
    return spark.read.parquet(os.path.join(sf_small, "mcq_bank.parquet")).orderBy("row_id").collect()


def test_two_examples_per_question_with_a_chain(spark, sf_small, bank_rows):
    first = {}
    for r in bank_rows:
        if r.question is not None and r.answer in ("A", "B", "C", "D"):
            first.setdefault(r.question, r)
    got = datasets.build_mixed_sft_set(spark, sf_small).collect()
    want = {(r.row_id, "letter") for r in first.values()}
    want |= {(r.row_id, "reasoning") for r in first.values() if len((r.reasoning or "").strip(WHITESPACE)) >= 10}
    assert len(got) == len(want) and {(r.row_id, r.variant) for r in got} == want
    rows = {r.row_id: r for r in first.values()}
    for r in got:
        source = rows[r.row_id]
        options = [f"{x}. {source[f'option_{x.lower()}'] or ''}" for x in "ABCD"]
        assert source.question.strip(WHITESPACE) in r.prompt_text and "\n".join(options) in r.prompt_text
        assert r.prompt_text.startswith("System: ") and r.prompt_text.endswith("\n\nAssistant: ")
        assert r.target_text == r.answer if r.variant == "letter" else r.target_text.endswith(f"答案：{r.answer}")
    tested = {r.row_id for r in got if r.split == "test"}
    assert len(tested) == math.ceil(0.05 * len(first)) and not tested & {r.row_id for r in got if r.split == "train"}


def test_batches_are_padded_on_the_left(spark, sf_small):
    examples = {(r.row_id, r.variant): r for r in datasets.build_mixed_sft_set(spark, sf_small).collect()}
    batches = {}
    for r in datasets.mixed_train_batches(spark, sf_small).collect():
        example = examples.pop((r.row_id, r.variant))
        prompt, target = ([ord(c) for c in t] for t in (example.prompt_text[:824], example.target_text[:200]))
        pad = r.padded_len - len(prompt) - len(target)
        assert r.input_ids == [0] * pad + prompt + target
        assert r.attention_mask == [0] * pad + [1] * (len(prompt) + len(target))
        assert r.labels == [-100] * (pad + len(prompt)) + target
        batches.setdefault(r.batch_no, []).append((r.split, r.padded_len, len(prompt) + len(target)))
    assert not examples
    for split in ("train", "test"):
        sizes = sorted(len(b) for b in batches.values() if b[0][0] == split)
        assert all(s == 8 for s in sizes[1:]) and sizes[0] <= 8
    for batch in batches.values():
        assert len({b[:2] for b in batch}) == 1 and batch[0][1] == -(-max(b[2] for b in batch) // 8) * 8


def test_second_extension_adds_nothing(spark, sf_small, tmp_folder):
    assert curation.extend_question_bank(spark, sf_small, extension=f"{tmp_folder}/more").count() > 0
    assert curation.extend_question_bank(spark, sf_small, extension=f"{tmp_folder}/more").count() == 0


def test_reward_report_counts(spark, sf_small):
    for r in reward_jobs.reward_report(spark, sf_small).collect():
        assert 0 < r.n_right + r.n_wrong <= r.n and 0.5 <= r.reward_mean <= 1 and r.reward_std >= 0
