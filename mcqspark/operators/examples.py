"""Training-set construction: prompts, instruction and chat examples, variants, ChatML text,
preference pairs and option-list records.

Templates are plain strings with ``{placeholders}``; each compiles to a single ``concat`` of
literals and columns, so rendering is native and constant parts fold at planning time.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mcqspark.functions import chains as ch
from mcqspark.functions.letters import LETTERS
from mcqspark.functions.text import empty_if_null

OPTION_COLUMNS = ["option_a", "option_b", "option_c", "option_d"]

# Default wording, topic-neutral and short. Every template is a parameter of the job that uses it.
DEFAULT_PROMPT = "{question}\n\n{options}\n\nAnswer:"
DEFAULT_SYSTEM = "You answer multiple-choice questions with the letter of the correct option."
VARIANT_TEMPLATES = {
    "standard": "Question: {question}\n\nOptions:\n{options}\n\nGive the letter of the correct option.",
    "concise": "{question}\n{options}\nLetter:",
    "direct": "Pick A, B, C or D.\n{question}\n{options}",
}
STEP_TEMPLATES = {
    1: "Think about this question first.\nQuestion: {question}",
    2: "Reason about these options.\n{options}",
    3: "Question: {question}\n{options}\nWhich option is correct?",
}
DEFAULT_REJECT_REASON = "This option does not fit the facts given in the question."

IM_START = "<|im_start|>"
IM_END = "<|im_end|>"


def option_block(prefix: str = "{L}. ", cols: Sequence[str] = OPTION_COLUMNS) -> Column:
    """Four lines 'A. text' .. 'D. text'; a null option renders as empty text."""
    lines = [F.concat(F.lit(prefix.format(L=L)), empty_if_null(c)) for L, c in zip(LETTERS, cols)]
    return F.concat_ws("\n", *lines)


def option_list(prefix: str = "{L}) ", cols: Sequence[str] = OPTION_COLUMNS) -> Column:
    return F.array(*[F.concat(F.lit(prefix.format(L=L)), empty_if_null(c)) for L, c in zip(LETTERS, cols)])


def fill_template(template: str, values: Mapping[str, Column]) -> Column:
    """Compile ``template`` with ``{name}`` placeholders into one concat of literals and columns."""
    parts: list[Column] = []
    pos = 0
    for m in re.finditer(r"\{(\w+)\}", template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(values[m.group(1)])
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def prompt(template: str = DEFAULT_PROMPT, question: str = "question") -> Column:
    return fill_template(template, {"question": empty_if_null(question), "options": option_block()})


def render_prompts(df: DataFrame, template: str = DEFAULT_PROMPT, out: str = "prompt") -> DataFrame:
    return df.withColumn(out, prompt(template))


def instruction_examples(df: DataFrame, template: str = DEFAULT_PROMPT) -> DataFrame:
    """instruction (the filled prompt), empty input, the answer letter as output."""
    return df.select("*", prompt(template).alias("instruction"), F.lit("").alias("input"),
                     F.col("answer").alias("output"))


def message(role: str, content: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), content.alias("content"))


def chat_examples(df: DataFrame, system: str = DEFAULT_SYSTEM, template: str = DEFAULT_PROMPT,
                  target: str = "answer") -> DataFrame:
    """messages = [system, user prompt, assistant target ('' when unlabelled)]."""
    msgs = F.array(message("system", F.lit(system)), message("user", prompt(template)),
                   message("assistant", empty_if_null(target)))
    return df.withColumn("messages", msgs)


def augment_formats(df: DataFrame, templates: Mapping[str, str] | None = None) -> DataFrame:
    """One row per (question, variant): the variant's prompt and the same target letter."""
    templates = VARIANT_TEMPLATES if templates is None else templates
    variants = F.array(*[F.struct(F.lit(v).alias("variant"), prompt(t).alias("prompt"))
                         for v, t in templates.items()])
    return (df.withColumn("_v", F.explode(variants))
              .select("*", F.col("_v.variant").alias("variant"), F.col("_v.prompt").alias("prompt"),
                      F.col("answer").alias("target")).drop("_v"))


def brief_reasoning_target(think: Column, reasoning: Column, answer: Column,
                           think_chars: int = 150, reasoning_chars: int = 200) -> Column:
    """'Think: ..' and 'Reasoning: ..' (shortened, skipped when empty), then 'Answer: L'."""
    t = empty_if_null(think)
    r = empty_if_null(reasoning)
    return F.concat_ws(
        "\n",
        F.when(t != "", F.concat(F.lit("Think: "), F.substring(t, 1, think_chars))),
        F.when(r != "", F.concat(F.lit("Reasoning: "), F.substring(r, 1, reasoning_chars))),
        F.concat(F.lit("Answer: "), answer))


def reasoning_examples(df: DataFrame, col: str = "reasoning", template: str = DEFAULT_PROMPT) -> DataFrame:
    """Brief reasoning targets from strictly parsed chains (a null chain gives empty sections)."""
    sec = ch.strict_sections(col)
    return df.select("*", prompt(template).alias("prompt"),
                     brief_reasoning_target(sec["think"], sec["reasoning"], F.col("answer")).alias("target"))


def numbered_steps_target(think: Column, reasoning: Column, reflection: Column, answer: Column) -> Column:
    """Numbered step-by-step target: shortened think (100), reasoning (150) and reflection (100)
    under fixed step numbers, skipping empty ones, then the answer."""
    t, r, f = (empty_if_null(x) for x in (think, reasoning, reflection))
    return F.concat_ws(
        "\n",
        F.when(t != "", F.concat(F.lit("Step 1: "), F.substring(t, 1, 100))),
        F.when(r != "", F.concat(F.lit("Step 2: "), F.substring(r, 1, 150))),
        F.when(f != "", F.concat(F.lit("Step 3: "), F.substring(f, 1, 100))),
        F.concat(F.lit("Answer: "), answer))


def numbered_step_examples(df: DataFrame, col: str = "reasoning", template: str = DEFAULT_PROMPT) -> DataFrame:
    """One numbered step-by-step example per chain."""
    sec = ch.strict_sections(col)
    return df.select("*", prompt(template).alias("prompt"),
                     numbered_steps_target(sec["think"], sec["reasoning"], sec["reflection"],
                                           F.col("answer")).alias("target"))


def step_examples(df: DataFrame, col: str = "reasoning", templates: Mapping[int, str] | None = None) -> DataFrame:
    """Three dialogue steps per chain: question -> think, options -> reasoning, both -> answer."""
    templates = STEP_TEMPLATES if templates is None else templates
    sec = ch.strict_sections(col)
    targets = {1: F.coalesce(sec["think"], F.lit("")), 2: F.coalesce(sec["reasoning"], F.lit("")),
               3: F.concat(F.lit("Answer: "), F.col("answer"))}
    steps = F.array(*[F.struct(F.lit(i).alias("step"), prompt(templates[i]).alias("prompt"),
                               targets[i].alias("target")) for i in (1, 2, 3)])
    return (df.withColumn("_s", F.explode(steps))
              .select("*", "_s.step", "_s.prompt", "_s.target").drop("_s"))


def chatml_turn(role: Column, content: Column) -> Column:
    return F.concat(F.lit(IM_START), role, F.lit("\n"), empty_if_null(content), F.lit(IM_END + "\n"))


def chatml_prompt(system: Column | None, user: Column) -> Column:
    """System (optional) and user turns followed by an open assistant turn."""
    turns = ([chatml_turn(F.lit("system"), system)] if system is not None else [])
    return F.concat(*turns, chatml_turn(F.lit("user"), user), F.lit(IM_START + "assistant\n"))


def plain_prompt(system: Column | None, user: Column) -> Column:
    parts = ([F.concat(F.lit("System: "), system, F.lit("\n\n"))] if system is not None else [])
    return F.concat(*parts, F.lit("User: "), user, F.lit("\n\nAssistant: "))


def plain_turn(role: Column, content: Column) -> Column:
    label = F.concat(F.upper(F.substring(role, 1, 1)), F.substring(role, 2, 2 ** 31 - 1))
    return F.concat(label, F.lit(": "), empty_if_null(content), F.lit("\n\n"))


def render_conversations(turns: DataFrame, dialect: str = "chatml") -> DataFrame:
    """Fold each conversation into ChatML prompt text ending at its last assistant reply.

    Exact repeated rows count once; turns are ordered by turn, then role, then text, with nulls
    first (a turn without a position is taken as the opening one). Turns after the last reply are
    ignored; a conversation with no reply gives no row.
    """
    rows = turns.select("conv_id", "turn", "role", "text").distinct()
    conv = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("t"))
    idx = F.array_max(F.transform("t", lambda x, i: F.when(x["role"] == "assistant", i).otherwise(-1)))
    conv = conv.withColumn("_i", idx).filter(F.col("_i") >= 0)
    earlier = F.slice("t", 1, F.col("_i"))
    reply = F.element_at("t", F.col("_i") + 1)
    if dialect == "chatml":
        text = F.array_join(F.transform(earlier, lambda x: chatml_turn(x["role"], x["text"])), "")
        opener, closer = IM_START + "assistant\n", IM_END
    elif dialect == "plain":
        text = F.array_join(F.transform(earlier, lambda x: plain_turn(x["role"], x["text"])), "")
        opener, closer = "Assistant: ", ""
    else:
        raise ValueError("dialect must be 'chatml' or 'plain'")
    return conv.select(
        "conv_id",
        F.concat(F.coalesce(text, F.lit("")), F.lit(opener)).alias("prompt_text"),
        F.concat(empty_if_null(reply["text"]), F.lit(closer)).alias("target_text"),
        F.col("_i").cast("int").alias("n_turns"))


def wrong_letters(answer: Column) -> Column:
    """The letters of A-D other than ``answer``, in order."""
    return F.array_remove(F.array(*[F.lit(L) for L in LETTERS]), answer)


def preference_pairs_full(df: DataFrame, col: str = "reasoning", template: str = DEFAULT_PROMPT,
                          reject_reason: str = DEFAULT_REJECT_REASON, k: int = 2) -> DataFrame:
    """``k`` pairs per question: right letter and its analysis sentence vs each of the first wrong letters."""
    analysis = ch.key_sentences(col)["analysis"]
    chosen = F.concat(F.lit("答案："), F.col("answer"), F.lit("\n理由："), analysis)
    return (df.withColumn("_p", prompt(template)).withColumn("_c", chosen)
              .select("*", F.posexplode(F.slice(wrong_letters(F.col("answer")), 1, k)).alias("_pos", "rejected_letter"))
              .select("*", (F.col("_pos") + 1).cast("int").alias("pair_no"), F.col("_p").alias("prompt"),
                      F.col("_c").alias("chosen"),
                      F.concat(F.lit("答案："), F.col("rejected_letter"), F.lit("\n理由："),
                               F.lit(reject_reason)).alias("rejected"))
              .drop("_pos", "_p", "_c"))


def preference_pairs_simple(df: DataFrame, col: str = "reasoning", template: str = DEFAULT_PROMPT,
                            reject_reason: str = DEFAULT_REJECT_REASON, max_chars: int = 300) -> DataFrame:
    """One pair per question: 'L\\nReasoning: flat chain' vs the first wrong letter."""
    flat = ch.flatten_chain(col, max_chars)
    first_wrong = F.element_at(wrong_letters(F.col("answer")), 1)
    return df.select("*", prompt(template).alias("prompt"),
                     F.concat(F.col("answer"), F.lit("\nReasoning: "), flat).alias("chosen"),
                     F.concat(first_wrong, F.lit("\nReasoning: "), F.lit(reject_reason)).alias("rejected"))


def pair_report(source: DataFrame, pairs: DataFrame, key: str = "row_id") -> DataFrame:
    """Rows in, rows that produced no pair, pairs out and pairs per row."""
    src = source.agg(F.count(F.lit(1)).alias("rows"))
    got = pairs.agg(F.count(F.lit(1)).alias("pairs"), F.countDistinct(key).alias("_paired"))
    return (src.crossJoin(got)
            .select("rows", (F.col("rows") - F.col("_paired")).alias("failures"), "pairs",
                    F.coalesce(F.try_divide(F.col("pairs").cast("double"), F.col("rows").cast("double")),
                               F.lit(0.0)).alias("pairs_per_row")))


def to_option_records(df: DataFrame, default_topic: str = "General", default_difficulty: str = "Medium") -> DataFrame:
    """Option-list records: lettered options array and default topic and difficulty."""
    return df.select("*", option_list().alias("options")).withColumns({
        "topic": F.coalesce("topic", F.lit(default_topic)),
        "difficulty": F.coalesce("difficulty", F.lit(default_difficulty))})


def full_reasoning_examples(sec: Column, answer: Column, user: Column) -> Column:
    """Two reasoning examples per chain (array of struct(variant, user, target)).

    The first lists the non-empty think, reasoning and reflection sections under bold headings,
    then the answer, separated by blank lines. The second gives the think section, or the reasoning
    when think is empty, then the answer.
    """
    think, reasoning, reflection = (F.coalesce(sec[s], F.lit("")) for s in ("think", "reasoning", "reflection"))
    first = F.concat_ws(
        "\n\n",
        F.when(think != "", F.concat(F.lit("**Think**\n"), think)),
        F.when(reasoning != "", F.concat(F.lit("**Reasoning**\n"), reasoning)),
        F.when(reflection != "", F.concat(F.lit("**Reflection**\n"), reflection)),
        F.concat(F.lit("**Answer**: "), answer))
    lead = F.when(think != "", think).otherwise(reasoning)
    second = F.concat_ws("\n\n", lead, F.concat(F.lit("Answer: "), answer))
    return F.array(F.struct(F.lit("reasoning_full").alias("variant"), user.alias("user"), first.alias("target")),
                   F.struct(F.lit("reasoning_short").alias("variant"), user.alias("user"), second.alias("target")))


def dialogue_steps(sec: Column, answer: Column, templates: Mapping[int, str] | None = None) -> Column:
    """Three dialogue examples per chain: question -> think, options -> reasoning, both -> answer."""
    templates = STEP_TEMPLATES if templates is None else templates
    targets = {1: F.coalesce(sec["think"], F.lit("")), 2: F.coalesce(sec["reasoning"], F.lit("")),
               3: F.concat(F.lit("Answer: "), answer)}
    return F.array(*[F.struct(F.lit(f"step_{i}").alias("variant"), prompt(templates[i]).alias("user"),
                              targets[i].alias("target")) for i in (1, 2, 3)])
