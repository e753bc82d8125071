"""Shared fragments for the reference SQL kept beside the jobs (DuckDB dialect).

Each job that has an exact definition carries a SQL constant stating what it returns, written
independently of the DataFrame code; the test suite runs it in DuckDB over the same tables and
compares results.
"""

from mcqspark.functions.text import WHITESPACE

# Strip Unicode white space from both ends (DuckDB's trim with an explicit character set).
def strip_sql(expr: str) -> str:
    return f"trim({expr}, '{WHITESPACE}')"


# The chosen reply per (run_id, item_id) and its first A-D letter.
CHOSEN_REPLIES_SQL = """
chosen AS (
  SELECT run_id, item_id, reply_id, response,
         nullif(regexp_extract(upper(response), '[ABCD]', 0), '') AS predicted
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, item_id
                                     ORDER BY attempt DESC, reply_id) AS rn
        FROM replies WHERE sample_no = 0 AND error IS NULL)
  WHERE rn = 1)"""

# One Unicode white-space character as a regular-expression class.
WS_CLASS = "[\\s" + WHITESPACE + "]"


def hash_sql(seed: str, key: str) -> str:
    """The seeded 60-bit hash of ``seeded_hash`` in DuckDB."""
    return f"('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 15))::BIGINT"


def options_block_sql(prefix: str = ". ") -> str:
    return " || chr(10) || ".join(f"'{L}{prefix}' || coalesce(option_{L.lower()}, '')" for L in "ABCD")


def prompt_sql(question: str = "question") -> str:
    """The default prompt: question, blank line, option block, blank line, 'Answer:'."""
    return f"coalesce({question}, '') || chr(10) || chr(10) || {options_block_sql()} || chr(10) || chr(10) || 'Answer:'"


def tag_sql(text: str, tag: str) -> str:
    return f"CASE WHEN regexp_matches({text}, '(?s)<{tag}>.*?</{tag}>') THEN regexp_extract({text}, '(?s)<{tag}>(.*?)</{tag}>', 1) END"


def strict_sections_sql(text: str = "reasoning") -> str:
    """Six strictly parsed sections as columns (null when the text is null or empty)."""
    cols = []
    for name, tag in [("question", "question"), ("think", "think"), ("reasoning", "reasoning"),
                      ("reflection", "reflection"), ("adjustment", "adjustment"), ("final_answer", "output")]:
        got = tag_sql(text, tag)
        if tag == "output":
            got = f"coalesce({got}, {tag_sql(text, 'o')})"
        cols.append(f"CASE WHEN {text} IS NULL OR {text} = '' THEN NULL "
                    f"ELSE coalesce({strip_sql(got)}, '') END AS {name}")
    return ", ".join(cols)
