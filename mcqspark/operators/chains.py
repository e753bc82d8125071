"""Reasoning-chain jobs: strict and lenient parsing, key sentences, flattening and validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mcqspark.functions import chains as ch
from mcqspark.functions.letters import is_letter, repaired_letter
from mcqspark.functions.text import strip_ws
from mcqspark.operators.common import safe_ratio


def parse_chains(df: DataFrame, col: str = "reasoning", lenient: bool = False) -> DataFrame:
    """Add the six section columns parsed from ``col`` (strict tags, or lenient forms)."""
    if lenient:
        withsec = ch.with_lenient_sections(df, col, "_sec")
    else:
        withsec = df.withColumn("_sec", ch.strict_sections(col))
    return withsec.withColumns(
        {s: F.col(f"_sec.{s}") for s in ch.SECTIONS}).drop("_sec")


def key_sentences(df: DataFrame, col: str = "reasoning", sep: str = "。") -> DataFrame:
    return df.withColumn("_k", ch.key_sentences(col, sep)).withColumns(
        {c: F.col(f"_k.{c}") for c in ("analysis", "key_point", "conclusion")}).drop("_k")


def flatten_chains(df: DataFrame, col: str = "reasoning", max_chars: int = 300, out: str = "flat") -> DataFrame:
    return df.withColumn(out, ch.flatten_chain(col, max_chars))


def _rooted(text: Column) -> Column:
    """The chain inside a root element that it can't close, as the root's name is the chain's own digest.

    Spark's reader takes tags in any case for a field's, so tags that differ from a section's in case only are renamed.
    """
    names = "|".join(ch.TAGS)
    other_case = F.regexp_replace(text, rf"(</?)(?!(?:{names})\b)(?=(?i:{names})[\s/>])", "$1other-")
    root = F.concat(F.lit("chain-"), F.md5(text))
    return F.concat(F.lit("<"), root, F.lit(">"), other_case, F.lit("</"), root, F.lit(">"))


def chain_problem(text: Column) -> Column:
    """Why a chain is invalid: 'not_xml', 'missing_tag', 'bad_output', or null when valid.

    The chain is read as XML inside a root element. Of repeated output tags the first counts.
    """
    fields = ", ".join(f"{tag} array<string>" for tag in ch.TAGS)
    root = F.from_xml(_rooted(text), f"{fields}, _broken string",
                      {"columnNameOfCorruptRecord": "_broken", "ignoreSurroundingSpaces": "false"})
    missing = F.array_contains(F.array(*[root[tag].isNull() for tag in ch.TAGS]), True)
    return (F.when(text.isNull(), None).when(root["_broken"].isNotNull(), "not_xml").when(missing, "missing_tag")
             .when(~F.coalesce(is_letter(F.get(root["output"], F.lit(0))), F.lit(False)), "bad_output"))


def chain_answer(text: Column) -> Column:
    """What the first output tag of a well-formed chain holds."""
    root = F.from_xml(_rooted(text), "output array<string>", {"ignoreSurroundingSpaces": "false"})
    return F.get(root["output"], F.lit(0))


def validate_chains(df: DataFrame, col: str = "reasoning") -> DataFrame:
    """Rows with a chain, labelled valid or with the first reason they fail."""
    return (df.filter(F.col(col).isNotNull())
              .withColumn("reason", chain_problem(F.col(col)))
              .withColumn("valid", F.col("reason").isNull()))


def section_coverage(df: DataFrame, col: str = "reasoning", answer: str = "answer") -> DataFrame:
    """Per section: fill rate, and label agreement with the chain's answer when filled or empty.

    One aggregation pass computes every section's counts; the result is unpivoted to one row
    per section.
    """
    parsed = parse_chains(df.filter(F.col(col).isNotNull()).select(col, answer), col)
    agree = F.coalesce(repaired_letter(answer) == strip_ws("final_answer"), F.lit(False))
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for s in ch.SECTIONS:
        filled = F.coalesce(F.col(s) != "", F.lit(False))
        aggs += [F.count_if(filled).alias(f"f_{s}"),
                 F.count_if(filled & agree).alias(f"af_{s}"),
                 F.count_if(~filled & agree).alias(f"ae_{s}")]
    one = parsed.agg(*aggs)
    rows = [F.struct(F.lit(s).alias("section"), F.col(f"f_{s}").alias("n_filled"),
                     F.col(f"af_{s}").alias("a_f"), F.col(f"ae_{s}").alias("a_e")) for s in ch.SECTIONS]
    out = one.select("n_rows", F.explode(F.array(*rows)).alias("r")).select("n_rows", "r.*")
    return out.select(
        "section", "n_rows", "n_filled",
        safe_ratio(F.col("n_filled"), F.col("n_rows"), None).alias("rate"),
        safe_ratio(F.col("a_f"), F.col("n_filled"), None).alias("agree_filled"),
        safe_ratio(F.col("a_e"), F.col("n_rows") - F.col("n_filled"), None).alias("agree_empty"))
