"""The letter that a free-form reply settles on, judged by how near its letters stand to words of choice.

A reply is split into words once. Letters A-D on their own, words that announce a choice, words that
confirm one, and ordinals are marked by their place among the words; the rules only compare places.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from mcqspark.functions.letters import LETTERS
from mcqspark.functions.text import col_of, empty_if_null, let

#: A word: letters with apostrophes inside, a number, or characters of another script in a row.
WORD = r"[A-Za-z]+(?:'[A-Za-z]+)*|[0-9]+(?:st|nd|rd|th)?|[\p{L}&&[^A-Za-z]]+"

# What words do, as patterns for a whole word in lower case.
ANNOUNCES = r"answers?|option|choice|choose|chose|select(?:ed|ing|ion)?|pick(?:ed)?|go|opt|conclusion|.*(?:答案|選擇|选择|選項|选项|選|选|結論|结论)(?:是|為|为|應為|应为)?"
CONFIRMS = "correct|right|accurate|best|.*(?:正確|正确|最佳|合適|合适).*"
DENIES = r"not|isn't|except|exclude|reject|.*(?:不是|排除|不選|不选|並非|并非)"
COUNTED = "option|choice|answer|one|statement"
ORDINALS = {"A": "first|1st", "B": "second|2nd|two|2", "C": "third|3rd|three|3", "D": "fourth|4th|four|last|4"}

#: Words after an A that go on about the choice, so that it is no article.
GOES_ON = ["is", "was", "would", "because", "since", "as", "and", "or", "not", "but", "over"]

#: How many words a letter may be away from the word that tells its role.
NEAR = 3


def words(response) -> Column:
    """The words of a reply, in order; none for a null one."""
    return F.regexp_extract_all(empty_if_null(response), F.lit(WORD), 0)


def _places(found: Column, pattern: str) -> Column:
    """Where words stand that match ``pattern`` as a whole."""
    return F.filter(F.transform(found, lambda word, k: F.when(F.lower(word).rlike(f"^(?:{pattern})$"), k)), lambda k: k.isNotNull())


def _letters(found: Column) -> Column:
    """The letters on their own, as structs of place and letter.

    A small letter counts at the start only. An A before a word in small letters is an article, unless that word goes on about
    the choice.
    """
    def letter(word: Column, k: Column) -> Column:
        after = F.coalesce(F.get(found, k + 1), F.lit(""))
        article = (F.upper(word) == "A") & after.rlike("^[a-z]") & ~after.isin(GOES_ON)
        alone = word.isin(*LETTERS) | ((k == 0) & F.upper(word).isin(*LETTERS))
        denied = (k > 0) & F.lower(F.coalesce(F.get(found, k - 1), F.lit(""))).rlike(f"^(?:{DENIES})$")
        return F.struct(k.alias("k"), F.when(alone & ~article & ~denied, F.upper(word)).alias("letter"))

    return F.filter(F.transform(found, letter), lambda x: x["letter"].isNotNull())


def _last(letters: Column) -> Column:
    return F.get(letters, F.size(letters) - 1)["letter"]


def _ordinal(found: Column) -> Column:
    """The letter of the last ordinal beside a word for what is counted."""
    def named(word: Column, k: Column) -> Column:
        beside = [F.lower(F.coalesce(F.when(k + step >= 0, F.get(found, k + step)), F.lit(""))).rlike(f"^(?:{COUNTED})$") for step in (-1, 1)]
        which = reduce(lambda rest, pair: F.when(F.lower(word).rlike(f"^(?:{pair[1]})$"), pair[0]).otherwise(rest), ORDINALS.items(),
                       F.lit(None).cast("string"))
        return F.struct(F.when(beside[0] | beside[1], which).alias("letter"))

    return _last(F.filter(F.transform(found, named), lambda x: x["letter"].isNotNull()))


def settled_letter(found) -> Column:
    """struct(letter, rule) from a reply's :func:`words`: the first rule that finds a letter, from sure to vague.

    ``LEADING`` the reply starts with it; ``ANNOUNCED`` it follows a word of choice, the last such counts; ``CONFIRMED`` a word
    such as 'correct' follows it; ``ORDINAL`` 'the second option'; ``ONLY_LETTER`` no other letter is named; ``LAST_LETTER``
    several are, and the last counts. Without any, the letter is null and the rule ``EMPTY_RESPONSE`` (no words) or
    ``NO_OPTION_FOUND``.
    """
    def judge(found: Column, letters: Column) -> Column:
        def near(pattern: str, after: bool) -> Column:
            def fits(x: Column, places: Column) -> Column:
                return F.exists(places, lambda k: (x["k"] - k if after else k - x["k"]).between(1, NEAR))
            return let(_places(found, pattern), lambda places: _last(F.filter(letters, lambda x: fits(x, places))))

        rules = {
            "LEADING": F.when(F.get(letters, F.lit(0))["k"] == 0, F.get(letters, F.lit(0))["letter"]),
            "ANNOUNCED": near(ANNOUNCES, after=True),
            "CONFIRMED": near(CONFIRMS, after=False),
            "ORDINAL": _ordinal(found),
            "ONLY_LETTER": F.when(F.size(F.array_distinct(letters["letter"])) == 1, _last(letters)),
            "LAST_LETTER": _last(letters),
        }
        decided = F.coalesce(*[F.when(letter.isNotNull(), F.struct(letter.alias("letter"), F.lit(rule).alias("rule")))
                               for rule, letter in rules.items()])
        nothing = F.when(F.size(found) == 0, "EMPTY_RESPONSE").otherwise("NO_OPTION_FOUND")
        return F.coalesce(decided, F.struct(F.lit(None).cast("string").alias("letter"), nothing.alias("rule")))

    return let(col_of(found), lambda found: let(_letters(found), lambda letters: judge(found, letters)))
