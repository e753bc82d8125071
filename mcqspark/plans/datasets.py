"""Training-data jobs that write files: SFT chat sets, reasoning sets, preference pairs,
token arrays, length batches, and bank file round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from mcqspark.functions import chains as ch
from mcqspark.functions.letters import is_letter
from mcqspark.functions.text import strip_ws
from mcqspark.operators import clean, examples as ex, packing, sample, tokens
from mcqspark.operators.common import keep_first
from mcqspark.plans.bank import CLEANED_BANK_SQL
from mcqspark.plans.oracle_sql import WS_CLASS, hash_sql, options_block_sql, prompt_sql, strip_sql
from mcqspark.session import materialize, scratch_dir
from mcqspark.sources import files
from mcqspark.sources.tables import read_table

DEFAULT_USER_TEMPLATE = "{question}\n{options}"
CHAT_SET_COLUMNS = ["row_id", "split", "prompt_text", "target_text"]


def chat_sft_rows(bank: DataFrame, system: str = ex.DEFAULT_SYSTEM,
                  user_template: str = DEFAULT_USER_TEMPLATE, seed: int = 42,
                  test_size: float = 0.05) -> DataFrame:
    """Cleaned bank rows as ChatML prompt/target text with a seeded train/test split by question."""
    # Splitting reads its input several times.
    cleaned = materialize(clean.clean_bank(bank.select("row_id", *clean.CONTENT_FIELDS)), "cleaned_bank")
    user = ex.fill_template(user_template, {"question": F.col("question"), "options": ex.option_block()})
    rows = cleaned.select("row_id", ex.chatml_prompt(F.lit(system), user).alias("prompt_text"),
                          F.concat(F.col("answer"), F.lit(ex.IM_END)).alias("target_text"))
    return sample.split_random(rows, "row_id", test_size, seed).select(*CHAT_SET_COLUMNS)


def token_budget_report(spark: SparkSession, folder: str, system: str = ex.DEFAULT_SYSTEM,
                        user_template: str = DEFAULT_USER_TEMPLATE) -> DataFrame:
    """Per catalogued model: how many cleaned-bank chat examples its token budgets would cut.

    Each cleaned question is rendered in both prompt dialects (ChatML, and plain 'System:/User:/
    Assistant:' blocks) with its target (the letter, closed by the end marker in ChatML), and
    measured in code-point tokens, the tokenizer the training-set jobs use by default. A model
    cuts an example when the prompt or target of its dialect exceeds its budget.
    """
    cleaned = clean.clean_bank(read_table(spark, folder, "mcq_bank").select("row_id", *clean.CONTENT_FIELDS))
    user = ex.fill_template(user_template, {"question": F.col("question"), "options": ex.option_block()})
    sys_col = F.lit(system)
    both = F.array(
        F.struct(F.lit("chatml").alias("dialect"),
                 F.length(ex.chatml_prompt(sys_col, user)).alias("prompt_tokens"),
                 F.length(F.concat(F.col("answer"), F.lit(ex.IM_END))).alias("target_tokens")),
        F.struct(F.lit("plain").alias("dialect"),
                 F.length(ex.plain_prompt(sys_col, user)).alias("prompt_tokens"),
                 F.length(F.col("answer")).alias("target_tokens")))
    lengths = cleaned.select(F.explode(both).alias("_e")).select("_e.*")
    models = read_table(spark, folder, "models")
    return tokens.budget_report(lengths, models).select(
        "model_name", "dialect", "max_prompt_tokens", "max_target_tokens", "n_examples", "n_prompt_cut",
        "n_target_cut", "n_cut", "share_cut", "longest_prompt", "longest_target")


# Written sets are read back with a fixed schema: inferring it would scan all the output again.
CHAT_SET_SCHEMA = StructType([StructField("row_id", LongType()), StructField("prompt_text", StringType()),
                              StructField("target_text", StringType()), StructField("split", StringType())])

REASONING_SET_SCHEMA = StructType([StructField("row_id", LongType()), StructField("variant", StringType()),
                                   StructField("prompt_text", StringType()),
                                   StructField("target_text", StringType()), StructField("split", StringType())])


def read_chat_set(spark: SparkSession, path: str) -> DataFrame:
    """Read a chat set written as JSON lines per split (the split comes from the folder name)."""
    back = files.read_jsonl(spark, path, CHAT_SET_SCHEMA)
    return back.select("row_id", "split", "prompt_text", "target_text")


def build_chat_sft_set(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Cleaned bank -> ChatML chat examples, split by question, written as JSON lines per split."""
    rows = chat_sft_rows(read_table(spark, folder, "mcq_bank"))
    out = out or scratch_dir(spark, "chat_sft_set")
    files.write_jsonl(rows, out, partition_by=["split"])
    return read_chat_set(spark, out)


def write_examples_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Chat examples written as JSON lines in one folder per split, then read back unchanged."""
    rows = chat_sft_rows(read_table(spark, folder, "mcq_bank"))
    out = scratch_dir(spark, "examples_jsonl")
    files.write_jsonl(rows, out, partition_by=["split"])
    return read_chat_set(spark, out)


def tokenize_examples(spark: SparkSession, folder: str, max_prompt: int = 512, max_target: int = 48) -> DataFrame:
    """Chat examples tokenised (one token per code point), prompt and target truncated separately."""
    rows = chat_sft_rows(read_table(spark, folder, "mcq_bank"))
    out = tokens.tokenize_examples(rows, tokens.CodepointTokenizer, max_prompt, max_target)
    return out.select("row_id", "input_ids", "attention_mask", "labels")


def length_batches(spark: SparkSession, folder: str, batch_size: int = 8) -> DataFrame:
    """Tokenised chat examples grouped into length-similar batches of eight, padded per batch."""
    toks = tokenize_examples(spark, folder)
    return tokens.length_batches(toks, batch_size).select(
        "row_id", "batch_no", "padded_len", "input_ids", "attention_mask", "labels")


def packed_examples(spark: SparkSession, folder: str, budget: int = 1024) -> DataFrame:
    """Tokenised chat examples packed whole into sequences of at most ``budget`` tokens, with each one's fill.

    Compared with padded batches, a trainer spends next to nothing on padding.
    """
    return packing.pack_examples(tokenize_examples(spark, folder), budget)


PAIR_COLUMNS = ["row_id", "split", "prompt", "chosen", "rejected"]


def grpo_pair_rows(bank: DataFrame, fraction: float = 0.5, seed: int = 42, test_size: float = 0.1,
                   min_split_rows: int = 10) -> tuple[DataFrame, DataFrame]:
    """(pairs, source rows): a seeded half of the labelled bank as one preference pair per row."""
    src = bank.filter(F.col("question").isNotNull() & is_letter("answer"))
    picked = sample.sample_exact(src, "row_id", fraction=fraction, seed=seed)
    pairs = ex.preference_pairs_simple(picked)
    split = sample.split_random(pairs, "row_id", test_size, seed, min_rows=min_split_rows)
    return split.select(*PAIR_COLUMNS), picked


def build_grpo_pair_set(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Preference pairs from half the bank with flattened reasoning, split and written per split.

    A report of rows, failures, pairs and pairs per row is written beside the pairs.
    """
    pairs, picked = grpo_pair_rows(read_table(spark, folder, "mcq_bank"))
    out = out or scratch_dir(spark, "grpo_pairs")
    pairs.write.partitionBy("split").parquet(f"{out}/pairs")
    written = spark.read.parquet(f"{out}/pairs")
    ex.pair_report(picked, written).write.parquet(f"{out}/report")
    return written.select(*PAIR_COLUMNS)


def tokenize_pairs(spark: SparkSession, folder: str, max_length: int = 512) -> DataFrame:
    """Preference pairs with prompt, chosen and rejected tokenised independently."""
    pairs, _ = grpo_pair_rows(read_table(spark, folder, "mcq_bank"))
    out = tokens.tokenize_pairs(pairs, tokens.CodepointTokenizer, max_length)
    return out.select("row_id", "prompt", "chosen", "rejected", "prompt_ids", "prompt_mask",
                      "chosen_ids", "chosen_mask", "rejected_ids", "rejected_mask")


TRAINING_MODES = ("simple", "reasoning", "step_by_step", "mixed")


def reasoning_sft_rows(bank: DataFrame, mode: str = "mixed", cap: int | None = None, seed: int = 42,
                       test_size: float = 0.1,
                       system: str = ex.DEFAULT_SYSTEM) -> DataFrame:
    """The reasoning fine-tuning set as rows: filter, dedup, balance, cap, parse, expand, split.

    * keep rows with a question and an exact A-D answer, one row per question (the first);
    * balance the four letters exactly, then keep ``cap`` rows by seeded hash, if it is given;
    * parse chains leniently; expand by ``mode``: ``simple`` (letter only), ``reasoning`` (two
      reasoning targets), ``step_by_step`` (three dialogue steps) or ``mixed`` (reasoning targets
      on even shuffled positions, letter targets otherwise); rows without a chain fall back to
      the letter target;
    * split by question, ``test_size`` of them for testing.
    """
    if mode not in TRAINING_MODES:
        raise ValueError(f"mode must be one of {TRAINING_MODES}")
    b = clean.keep_valid_answers(clean.drop_incomplete(bank)).select(
        "row_id", "question", *ex.OPTION_COLUMNS, "answer", "reasoning")
    # The deduplicated bank is read by every exact rank below (counts, then rows); writing it
    # once keeps the whole-row grouping from running again for each read.
    b = materialize(keep_first(b, ["question"], "row_id"), "reasoning_bank")
    b = sample.balance_classes(b, "answer", "row_id", seed)
    # One global seeded rank serves the cap, the shuffled position and the split: the first
    # ``cap`` ranks are kept, their rank is their position, and the lowest ranks are the test set.
    ranked = sample.hash_rank(b, "row_id", seed)
    n_kept = F.col("_n") if cap is None else F.least(F.col("_n"), F.lit(cap))
    test_share = F.lit(test_size).cast("decimal(20,10)")
    b = (ranked.filter(F.col("_rank") <= n_kept)
               .withColumn("position", F.col("_rank"))
               .withColumn("split", F.when(F.col("_rank") <= F.ceil(n_kept.cast("decimal(20,0)") * test_share),
                                           "test").otherwise("train"))
               .drop("_rank", "_n"))
    b = ch.with_lenient_sections(b, "reasoning", "_sec")
    user = ex.prompt(ex.DEFAULT_PROMPT)
    letter = F.array(F.struct(F.lit("simple").alias("variant"), user.alias("user"),
                              F.col("answer").alias("target")))
    reasoning = ex.full_reasoning_examples(F.col("_sec"), F.col("answer"), user)
    steps = ex.dialogue_steps(F.col("_sec"), F.col("answer"))
    has_chain = F.col("_sec").isNotNull()
    if mode == "simple":
        chosen = letter
    elif mode == "reasoning":
        chosen = F.when(has_chain, reasoning).otherwise(letter)
    elif mode == "step_by_step":
        chosen = F.when(has_chain, steps).otherwise(letter)
    else:
        even = (F.col("position") % 2) == 0
        chosen = F.when(has_chain & even, reasoning).otherwise(letter)
    rows = b.select("row_id", "split", F.explode(chosen).alias("_e"))
    return rows.select("row_id", F.col("_e.variant").alias("variant"), "split",
                       ex.chatml_prompt(F.lit(system), F.col("_e.user")).alias("prompt_text"),
                       F.concat(F.col("_e.target"), F.lit(ex.IM_END)).alias("target_text"))


def build_reasoning_sft_set(spark: SparkSession, folder: str, out: str | None = None,
                            mode: str = "mixed") -> DataFrame:
    """The reasoning fine-tuning data job, written as JSON lines per split."""
    rows = reasoning_sft_rows(read_table(spark, folder, "mcq_bank"), mode)
    out = out or scratch_dir(spark, "reasoning_sft_set")
    files.write_jsonl(rows, out, partition_by=["split"])
    back = files.read_jsonl(spark, out, REASONING_SET_SCHEMA)
    return back.select("row_id", "variant", "split", "prompt_text", "target_text")


MIXED_SET_SCHEMA = "row_id long, variant string, answer string, prompt_text string, target_text string, split string"


def mixed_sft_rows(bank: DataFrame, test_size: float = 0.05, seed: int = 42, system: str = ex.DEFAULT_SYSTEM) -> DataFrame:
    """Two examples per labelled question: its letter, and its reasoning followed by the letter.

    Of rows with the same question the first counts. A question without at least ten characters of
    reasoning gives the letter example only. Both examples of a question are in the same split.
    """
    bank = bank.filter(F.col("question").isNotNull() & is_letter("answer"))
    first = keep_first(bank.select("row_id", "question", *ex.OPTION_COLUMNS, "answer", "reasoning"), ["question"], "row_id")
    rows = sample.split_random(materialize(first, "mixed_sft_questions"), "row_id", test_size, seed)
    rows = ch.with_lenient_sections(rows, "reasoning", "_sec")
    user = ex.prompt(ex.DEFAULT_PROMPT)
    answer = F.concat(F.lit("答案："), F.col("answer"))
    chain = F.concat_ws("\n\n", *[F.when(F.col(f"_sec.{s}") != "", F.concat(F.lit(label), F.col(f"_sec.{s}")))
                                  for s, label in (("think", "思考："), ("reasoning", "推理："))], answer)
    reasoned = F.length(strip_ws("reasoning")) >= 10
    examples = F.array_compact(F.array(
        F.struct(F.lit("letter").alias("variant"), F.col("answer").alias("target")),
        F.when(reasoned, F.struct(F.lit("reasoning").alias("variant"), chain.alias("target")))))
    return (rows.withColumn("question", strip_ws("question"))
                .select("row_id", "split", "answer", ex.plain_prompt(F.lit(system), user).alias("prompt_text"),
                        F.explode(examples).alias("_e"))
                .select("row_id", "_e.variant", "split", "answer", "prompt_text", F.col("_e.target").alias("target_text")))


def build_mixed_sft_set(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """A letter example for every labelled question and a reasoning example for every chain,
    written as JSON lines per split."""
    out = out or scratch_dir(spark, "mixed_sft_set")
    files.write_jsonl(mixed_sft_rows(read_table(spark, folder, "mcq_bank")), out, partition_by=["split"])
    return files.read_jsonl(spark, out, MIXED_SET_SCHEMA).select(
        "row_id", "variant", "split", "answer", "prompt_text", "target_text")


def mixed_train_batches(spark: SparkSession, folder: str, batch_size: int = 8, max_prompt: int = 824,
                        max_target: int = 200) -> DataFrame:
    """The mixed set tokenised and, per split, in left-padded batches of similar length."""
    rows = build_mixed_sft_set(spark, folder).withColumn("example", F.concat_ws(":", "row_id", "variant"))
    examples = materialize(tokens.tokenize_examples(rows, tokens.CodepointTokenizer, max_prompt, max_target).select(
        "row_id", "variant", "split", "example", "input_ids", "attention_mask", "labels"), "mixed_examples")
    train, test = (tokens.length_batches(examples.filter(F.col("split") == part), batch_size, key="example", pad_left=True)
                   for part in ("train", "test"))
    used = examples.agg(F.ceil(F.count_if(F.col("split") == "train") / batch_size).alias("_used"))
    test = test.crossJoin(F.broadcast(used)).withColumn("batch_no", F.col("batch_no") + F.col("_used"))
    columns = ["row_id", "variant", "split", "batch_no", "padded_len", "input_ids", "attention_mask", "labels"]
    return train.select(*columns).unionByName(test.select(*columns))


BANK_TSV_COLUMNS = ["row_id", "question", "option_a", "option_b", "option_c", "option_d", "answer", "reasoning"]


def bank_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The bank written as headed CSV and read back as text, cast to the original types."""
    b = read_table(spark, folder, "mcq_bank")
    path = scratch_dir(spark, "bank_csv")
    files.write_bank_csv(b, path, header=True)
    return files.read_bank_csv(spark, path, schema=b.schema)


def bank_tsv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The bank written as tab-separated text starting with a byte-order mark, and read back."""
    b = read_table(spark, folder, "mcq_bank").select(*BANK_TSV_COLUMNS)
    path = scratch_dir(spark, "bank_tsv")
    files.write_bank_csv(b, path, header=True, sep="\t", bom=True)
    return files.read_bank_csv(spark, path, schema=b.schema, sep="\t")


def audit_jsonl_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every option-record JSON line checked, with the reason each bad one fails."""
    lines = read_table(spark, folder, "option_lines")
    return files.audit_json_lines(lines).select("line_id", "file_name", "line_no", "ok", "reason")


_NA = ", ".join(f"'{w}'" for w in files.NA_WORDS)


def _na_null(col: str) -> str:
    return f"CASE WHEN {col} = '' OR {col} IN ({_NA}) THEN NULL ELSE {col} END AS {col}"


_TEXT_COLUMNS = {"source_file", "question", "option_a", "option_b", "option_c", "option_d", "answer", "reasoning",
                 "topic", "difficulty", "qtype", "lang"}
_ALL_COLUMNS = ["row_id", "source_file", "line_no", "question", "option_a", "option_b", "option_c", "option_d",
                "answer", "reasoning", "topic", "difficulty", "qtype", "lang", "quality", "created_at", "ingested_at"]

BANK_CSV_ROUNDTRIP_SQL = "SELECT " + ", ".join(
    _na_null(c) if c in _TEXT_COLUMNS else c for c in _ALL_COLUMNS) + " FROM mcq_bank"

BANK_TSV_ROUNDTRIP_SQL = "SELECT " + ", ".join(
    _na_null(c) if c in _TEXT_COLUMNS else c for c in BANK_TSV_COLUMNS) + " FROM mcq_bank"

_CHAT_ROWS_SQL = f"""
chat AS (
  SELECT row_id,
         '<|im_start|>system' || chr(10) || '{ex.DEFAULT_SYSTEM}' || '<|im_end|>' || chr(10)
         || '<|im_start|>user' || chr(10) || question || chr(10) || {options_block_sql()} || '<|im_end|>' || chr(10)
         || '<|im_start|>assistant' || chr(10) AS prompt_text,
         answer || '<|im_end|>' AS target_text,
         CASE WHEN row_number() OVER (ORDER BY {hash_sql("42", "row_id")}, row_id)
                   <= ceil(CAST(count(*) OVER () AS DECIMAL(20, 0)) * CAST(0.05 AS DECIMAL(20, 10)))
              THEN 'test' ELSE 'train' END AS split
  FROM ({CLEANED_BANK_SQL}))"""

BUILD_CHAT_SFT_SET_SQL = f"WITH {_CHAT_ROWS_SQL} SELECT row_id, split, prompt_text, target_text FROM chat"

WRITE_EXAMPLES_JSONL_SQL = BUILD_CHAT_SFT_SET_SQL

TOKEN_BUDGET_REPORT_SQL = f"""
WITH c AS ({CLEANED_BANK_SQL}),
u AS (SELECT answer, question || chr(10) || {options_block_sql()} AS usr FROM c),
l AS (
  SELECT 'chatml' AS dialect,
         length('<|im_start|>system' || chr(10) || '{ex.DEFAULT_SYSTEM}' || '<|im_end|>' || chr(10)
                || '<|im_start|>user' || chr(10) || usr || '<|im_end|>' || chr(10)
                || '<|im_start|>assistant' || chr(10)) AS p, length(answer || '<|im_end|>') AS t FROM u
  UNION ALL
  SELECT 'plain', length('System: {ex.DEFAULT_SYSTEM}' || chr(10) || chr(10) || 'User: ' || usr
                         || chr(10) || chr(10) || 'Assistant: '), length(answer) FROM u)
SELECT m.model_name, m.dialect, m.max_prompt_tokens, m.max_target_tokens,
       count(l.p) AS n_examples,
       count(l.p) FILTER (WHERE l.p > m.max_prompt_tokens) AS n_prompt_cut,
       count(l.p) FILTER (WHERE l.t > m.max_target_tokens) AS n_target_cut,
       count(l.p) FILTER (WHERE l.p > m.max_prompt_tokens OR l.t > m.max_target_tokens) AS n_cut,
       coalesce(count(l.p) FILTER (WHERE l.p > m.max_prompt_tokens OR l.t > m.max_target_tokens)
                / nullif(count(l.p), 0), 0) AS share_cut,
       max(l.p) AS longest_prompt, max(l.t) AS longest_target
FROM models m LEFT JOIN l ON l.dialect = m.dialect
GROUP BY m.model_name, m.dialect, m.max_prompt_tokens, m.max_target_tokens
"""


def _codepoints(text: str, n: int) -> str:
    return f"list_transform(string_split({text}, ''), lambda c: CAST(unicode(c) AS INTEGER))[1:{n}]"


_TOKENS_SQL = f"""
toks AS (
  SELECT row_id, {_codepoints("prompt_text", 512)} AS p, {_codepoints("target_text", 48)} AS t FROM chat),
ex AS (
  SELECT row_id, list_concat(p, t) AS input_ids,
         list_transform(list_concat(p, t), lambda x: CAST(1 AS INTEGER)) AS attention_mask,
         list_concat(list_transform(p, lambda x: CAST(-100 AS INTEGER)), t) AS labels
  FROM toks)"""

TOKENIZE_EXAMPLES_SQL = f"WITH {_CHAT_ROWS_SQL}, {_TOKENS_SQL} SELECT * FROM ex"

LENGTH_BATCHES_SQL = f"""
WITH {_CHAT_ROWS_SQL}, {_TOKENS_SQL},
r AS (SELECT *, (row_number() OVER (ORDER BY len(input_ids), {hash_sql("42", "row_id")}, row_id) - 1) // 8 AS batch_no
      FROM ex),
b AS (SELECT *, CAST(ceil(max(len(input_ids)) OVER (PARTITION BY batch_no) / 8) * 8 AS INTEGER) AS padded_len FROM r)
SELECT row_id, CAST(batch_no AS BIGINT) AS batch_no, padded_len,
       list_concat(input_ids, list_transform(range(padded_len - len(input_ids)), lambda x: CAST(0 AS INTEGER))) AS input_ids,
       list_concat(attention_mask, list_transform(range(padded_len - len(input_ids)), lambda x: CAST(0 AS INTEGER)))
         AS attention_mask,
       list_concat(labels, list_transform(range(padded_len - len(input_ids)), lambda x: CAST(-100 AS INTEGER))) AS labels
FROM b
"""

_PAIRS_SQL = f"""
src AS (SELECT * FROM mcq_bank WHERE question IS NOT NULL AND answer IN ('A', 'B', 'C', 'D')),
picked AS (
  SELECT * FROM (SELECT *, row_number() OVER (ORDER BY {hash_sql("42", "row_id")}, row_id) AS rk,
                        count(*) OVER () AS n FROM src)
  WHERE rk <= greatest(1, floor(n * 0.5))),
pairs AS (
  SELECT row_id, {prompt_sql()} AS prompt,
         answer || chr(10) || 'Reasoning: ' ||
           substr({strip_sql(f"regexp_replace(regexp_replace(coalesce(reasoning, ''), '<[^>]+>', '', 'g'), '{WS_CLASS}+', ' ', 'g')")}, 1, 300)
           || '...' AS chosen,
         list_filter(['A', 'B', 'C', 'D'], lambda x: x <> answer)[1] || chr(10) || 'Reasoning: '
           || '{ex.DEFAULT_REJECT_REASON}' AS rejected
  FROM picked),
split AS (
  SELECT *, CASE WHEN count(*) OVER () > 10
                      AND row_number() OVER (ORDER BY {hash_sql("42", "row_id")}, row_id)
                          <= ceil(CAST(count(*) OVER () AS DECIMAL(20, 0)) * CAST(0.1 AS DECIMAL(20, 10)))
                 THEN 'test' ELSE 'train' END AS split
  FROM pairs)"""

BUILD_GRPO_PAIR_SET_SQL = f"WITH {_PAIRS_SQL} SELECT row_id, split, prompt, chosen, rejected FROM split"

TOKENIZE_PAIRS_SQL = f"""
WITH {_PAIRS_SQL}
SELECT row_id, prompt, chosen, rejected,
       {_codepoints("prompt", 512)} AS prompt_ids, list_transform({_codepoints("prompt", 512)}, lambda x: CAST(1 AS INTEGER)) AS prompt_mask,
       {_codepoints("chosen", 512)} AS chosen_ids, list_transform({_codepoints("chosen", 512)}, lambda x: CAST(1 AS INTEGER)) AS chosen_mask,
       {_codepoints("rejected", 512)} AS rejected_ids, list_transform({_codepoints("rejected", 512)}, lambda x: CAST(1 AS INTEGER)) AS rejected_mask
FROM split
"""
