"""Reward terms for completions, as native column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from mcqspark.functions.text import col_of

# Answer markers that earn the format reward: English 'Answer:' and Chinese 答案 with a
# full-width colon.
ANSWER_MARKERS = ["Answer:", "答案："]
# Phrases that introduce a reason: 理由 (reason) with a full-width colon, 因為 (because), 根據 (based on).
REASON_MARKERS = ["理由：", "因為", "根據"]
# Neutral terms: 可能 (possibly), 相對 (relatively), 不同觀點 (different views), 平衡 (balance).
NEUTRAL_TERMS = ["可能", "相對", "不同觀點", "平衡"]
# Biased terms: 絕對 (absolutely), 必須 (must), 唯一 (the only), 錯誤 (wrong).
BIASED_TERMS = ["絕對", "必須", "唯一", "錯誤"]


def contains_any(c, needles: Sequence[str]) -> Column:
    c = col_of(c)
    cond = F.lit(False)
    for n in needles:
        cond = cond | c.contains(n)
    return cond


def terms_present(c, terms: Sequence[str]) -> Column:
    """How many of ``terms`` occur in the text, each counted once."""
    c = col_of(c)
    total = F.lit(0)
    for t in terms:
        total = total + F.when(c.contains(t), 1).otherwise(0)
    return total


def whitespace_tokens(c) -> Column:
    """Number of non-empty white-space-separated pieces."""
    return F.regexp_count(col_of(c), F.lit(r"(?U)\S+"))


def format_reward(c, markers: Sequence[str] = ANSWER_MARKERS) -> Column:
    return F.when(contains_any(c, markers), F.lit(1.0)).otherwise(F.lit(0.5))


def neutrality(c, neutral: Sequence[str] = NEUTRAL_TERMS, biased: Sequence[str] = BIASED_TERMS) -> Column:
    """struct(neutral_hits, biased_hits, tokens, score); score = (n - b) / max(1, tokens)."""
    n = terms_present(c, neutral)
    b = terms_present(c, biased)
    t = whitespace_tokens(c)
    return F.struct(n.cast("int").alias("neutral_hits"), b.cast("int").alias("biased_hits"),
                    t.cast("int").alias("tokens"),
                    ((n - b) / F.greatest(F.lit(1), t)).cast("double").alias("score"))


def composite_tenths(c, extracted: Column, with_neutrality: bool = False,
                     neutral: Sequence[str] = NEUTRAL_TERMS, biased: Sequence[str] = BIASED_TERMS) -> Column:
    """Composite reward in integer tenths: 5, +3 for an answer marker, +2 for a reason, +1 for
    more neutral than biased terms (optional); at least 7 when a letter was extracted; at most 10.

    Integer tenths keep 0.5 + 0.3 + 0.2 exact; callers divide by 10 at the end.
    """
    v = (F.lit(5) + F.when(contains_any(c, ANSWER_MARKERS), 3).otherwise(0)
         + F.when(contains_any(c, REASON_MARKERS), 2).otherwise(0))
    if with_neutrality:
        v = v + F.when(terms_present(c, neutral) > terms_present(c, biased), 1).otherwise(0)
    v = F.when(extracted, F.greatest(v, F.lit(7))).otherwise(v)
    return F.least(v, F.lit(10))
