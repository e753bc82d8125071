"""Synthetic question generation: task grids, prompts, and flattening generator replies.

Generator replies are JSON envelopes. The question list sits at
``choices[0].message.content.questions``, where ``content`` may be an object or a string that
holds JSON; older replies carry a top-level ``questions``. ``get_json_object`` returns the text
of either form, so one native path handles both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mcqspark.functions.json import STRICT_JSON, is_json_object
from mcqspark.functions.letters import LETTERS

# Field names of one generated item: question, options A-D, correct answer, reasoning.
ITEM_FIELDS = ["題目", "選項A", "選項B", "選項C", "選項D", "正確答案", "推理正確答案"]
OUTPUT_FIELDS = ["question", "option_a", "option_b", "option_c", "option_d", "answer", "reasoning"]
ITEM_SCHEMA = "struct<" + ",".join(f"`{f}`:string" for f in ITEM_FIELDS) + ">"


def question_list(body: Column) -> Column:
    """The generator's question list as an array of items, or null when absent or unparseable.

    An item has a field's text, or null where the field is missing or no string. A list element that
    is no object is an item without fields.
    """
    content = F.get_json_object(body, "$.choices[0].message.content")
    nested = F.when(is_json_object(content), F.get_json_object(content, "$.questions"))
    listed = F.coalesce(nested, F.get_json_object(body, "$.questions"))
    elements = F.from_json(listed, "array<string>", STRICT_JSON)
    return F.when(is_json_object(body), F.transform(elements, _item))


def _item(element: Column) -> Column:
    parsed, value = F.from_json(element, ITEM_SCHEMA, STRICT_JSON), F.try_parse_json(element)

    def text(field: str) -> Column:
        kind = F.schema_of_variant(F.try_variant_get(value, f"$.{field}", "variant"))
        # An object that repeats a key has no variant; its last value counts.
        return F.when(F.coalesce(kind, F.lit("STRING")) == "STRING", parsed[field]).alias(field)

    return F.struct(*[text(f) for f in ITEM_FIELDS])


def item_valid(item: Column) -> Column:
    cond = F.lit(True)
    for f in ITEM_FIELDS:
        v = item[f]
        cond = cond & v.isNotNull() & (v != "")
    return cond & item["正確答案"].isin(*LETTERS)


def explode_generated(df: DataFrame, col: str = "body") -> DataFrame:
    """One row per list element, ``item_no`` its 0-based position, with the item's fields."""
    return (df.select("*", F.posexplode(question_list(F.col(col))).alias("item_no", "_item"))
              .withColumn("item_no", F.col("item_no").cast("int")))


def validate_generated(df: DataFrame) -> DataFrame:
    """Keep items whose seven fields are non-empty strings and whose answer is exactly A-D."""
    kept = df.filter(item_valid(F.col("_item")))
    return kept.select("*", *[F.col("_item")[f].alias(o) for f, o in zip(ITEM_FIELDS, OUTPUT_FIELDS)]).drop("_item")


def generated_questions(df: DataFrame, col: str = "body") -> DataFrame:
    return validate_generated(explode_generated(df, col))


def _answer_is(letter: str):
    return lambda x: F.coalesce(x["正確答案"] == letter, F.lit(False))


def batch_report(df: DataFrame, col: str = "body") -> DataFrame:
    """Per reply: raw and valid item counts and answer shares (whole percents, before filtering).

    Counted with array functions inside each row, so the report needs no explode or shuffle.
    """
    df = df.withColumn("_items", question_list(F.col(col)))
    items = F.col("_items")
    raw = F.coalesce(F.size(items), F.lit(0))
    raw = F.when(items.isNull(), F.lit(0)).otherwise(raw)
    valid = F.coalesce(F.size(F.filter(items, item_valid)), F.lit(0))
    out = df.select("*", raw.cast("int").alias("raw_count"), valid.cast("int").alias("valid_count"))
    for L in LETTERS:
        hits = F.coalesce(F.size(F.filter("_items", _answer_is(L))), F.lit(0))
        pct = F.round(F.try_divide(hits.cast("decimal(20,0)") * 100, F.col("raw_count").cast("decimal(20,0)")), 0)
        out = out.withColumn(f"pct_{L.lower()}", F.coalesce(pct, F.lit(0)).cast("int"))
    return out.drop("_items")


def generation_grid(spark: SparkSession, topics: Sequence[str], difficulties: Sequence[str],
                    qtypes: Sequence[str], cycles: int) -> DataFrame:
    """Every (cycle, topic, difficulty, qtype) task, question type varying fastest.

    Built from ``range`` with arithmetic decoding of the task number, so it needs no join.
    """
    nt, nd, nq = len(topics), len(difficulties), len(qtypes)
    per_cycle = nt * nd * nq
    t = F.array(*[F.lit(x) for x in topics])
    d = F.array(*[F.lit(x) for x in difficulties])
    q = F.array(*[F.lit(x) for x in qtypes])
    idx = F.col("id") % per_cycle
    return spark.range(cycles * per_cycle).select(
        F.col("id").alias("task_id"),
        (F.col("id") / per_cycle).cast("int").alias("cycle"),
        idx.cast("int").alias("task_no"),
        F.element_at(t, (idx / (nd * nq)).cast("int") + 1).alias("topic"),
        F.element_at(d, ((idx / nq) % nd).cast("int") + 1).alias("difficulty"),
        F.element_at(q, (idx % nq).cast("int") + 1).alias("qtype"))


def grid_from_calls(calls: DataFrame) -> DataFrame:
    """The task grid rebuilt from the dimension values seen in generator calls, on the executors.

    Each dimension's distinct values are numbered in sorted order (a window over the distinct
    values only), crossed with each other and with ``0..max(cycle)``; task numbers follow
    :func:`generation_grid`, question type varying fastest.
    """
    dims = ("topic", "difficulty", "qtype")

    def numbered(c: str) -> DataFrame:
        vals = calls.select(c).filter(F.col(c).isNotNull()).distinct()
        return vals.withColumn(f"_{c}", F.row_number().over(Window.orderBy(c)) - 1)

    sizes = calls.agg(*[F.count_distinct(c).alias(f"_n_{c}") for c in dims],
                      F.max("cycle").alias("_max_cycle"))
    cycles = sizes.select("*", F.explode(F.sequence(F.lit(0), F.col("_max_cycle").cast("int"))).alias("cycle"))
    task_no = (F.col("_topic") * F.col("_n_difficulty") * F.col("_n_qtype")
               + F.col("_difficulty") * F.col("_n_qtype") + F.col("_qtype"))
    per_cycle = F.col("_n_topic") * F.col("_n_difficulty") * F.col("_n_qtype")
    grid = cycles
    for c in dims:
        grid = grid.crossJoin(numbered(c))
    return grid.select((F.col("cycle") * per_cycle + task_no).cast("bigint").alias("task_id"),
                       F.col("cycle").cast("int").alias("cycle"), task_no.cast("int").alias("task_no"),
                       *dims)


# Default generation prompt, topic-neutral; {mix} is the answer-mix guidance, the rest come from
# the task. The wording is a parameter of generation_prompts.
DEFAULT_GENERATION_TEMPLATE = (
    "Write {count} multiple-choice questions about {topic} at {difficulty} difficulty, "
    "question type: {qtype}.\n"
    "Answer letters should follow this mix: {mix}.\n"
    "Reply with JSON only: {{\"questions\": [{{\"題目\": ..., \"選項A\": ..., \"選項B\": ..., "
    "\"選項C\": ..., \"選項D\": ..., \"正確答案\": one of A-D, \"推理正確答案\": ...}}]}}.\n"
    "Requirements: four distinct options, exactly one correct option, reasoning that supports it.")


def mix_guidance(target_mix: dict[str, float]) -> str:
    """'A 25%, B 25%, ...' from letter shares."""
    return ", ".join(f"{k} {round(100 * v)}%" for k, v in target_mix.items())


def generation_prompts(grid: DataFrame, target_mix: dict[str, float], count: int = 3,
                       template: str = DEFAULT_GENERATION_TEMPLATE) -> DataFrame:
    """One generation prompt per grid task, compiled to a native concat."""
    from mcqspark.operators.examples import fill_template

    values = {"count": F.lit(str(count)), "topic": F.col("topic"), "difficulty": F.col("difficulty"),
              "qtype": F.col("qtype"), "mix": F.lit(mix_guidance(target_mix))}
    literal = template.replace("{{", "\x01").replace("}}", "\x02")
    prompt = fill_template(literal, values)
    return grid.withColumn("prompt", F.translate(prompt, "\x01\x02", "{}"))
