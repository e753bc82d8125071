"""File sources and sinks: question-bank CSV/TSV, JSON lines, submissions and audit tables.

Text files are read as all-string columns and cast explicitly to the expected schema, so types
never depend on inference. CSV writing quotes a field only when it holds the separator, a quote or
a line break, doubles inner quotes, and keeps leading and trailing white space.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mcqspark.functions.json import STRICT_JSON, is_json_object
from mcqspark.functions.letters import is_letter
from mcqspark.functions.text import empty_if_null, strip_ws

# Text values a pandas CSV reader turns into missing values by default; we read them as null.
NA_WORDS = ["N/A", "NA", "NULL", "null", "NaN", "nan", "None", "n/a", "#N/A", "<NA>"]

BOM = "\ufeff"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _writer(df: DataFrame, sep: str, header: bool, mode: str):
    return (df.write.mode(mode)
            .option("header", header)
            .option("sep", sep)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .option("timestampNTZFormat", TIMESTAMP_FORMAT)
            .option("encoding", "UTF-8"))


def write_bank_csv(df: DataFrame, path: str, mode: str = "errorifexists", header: bool = True,
                   sep: str = ",", bom: bool = False, single_file: bool = False) -> None:
    """Write a bank as delimited text. ``bom`` starts each file with a UTF-8 byte-order mark.

    ``single_file`` funnels the rows through one task to produce one file; use it only for
    outputs a person or a grader reads as a single file (submissions, small audits).
    """
    out = df
    if bom and header:
        first = out.columns[0]
        out = out.withColumnRenamed(first, BOM + first)
    if single_file:
        out = out.coalesce(1)
    _writer(out, sep, header, mode).csv(path)


def with_file_order(df: DataFrame, out: str = "row_idx") -> DataFrame:
    """Add ``out``: a dense 1-based row number in file order (by file path, then position).

    ``df`` must be a file scan. Each input split (a file, or a block of one) is read by one task
    as one contiguous run of rows, so ``monotonically_increasing_id`` minus the split's first id
    is the row's position within the split. A table with one row per split (its first id and row
    count) turns into split offsets with a running sum; no task sees more than one split's rows.
    """
    d = (df.withColumn("_file", F.col("_metadata.file_path"))
           .withColumn("_block", F.col("_metadata.file_block_start"))
           .withColumn("_mid", F.monotonically_increasing_id()))
    splits = d.groupBy("_file", "_block").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    return (d.join(offsets, ["_file", "_block"])
             .withColumn(out, F.col("_off") + F.col("_mid") - F.col("_first") + 1)
             .drop("_file", "_block", "_mid", "_first", "_off"))


def read_bank_csv(spark: SparkSession, path: str, schema: StructType | None = None,
                  header: bool = True, sep: str = ",", na_words: Sequence[str] = NA_WORDS,
                  columns: Sequence[str] | None = None, partitions: int | None = None,
                  row_index: str | None = None) -> DataFrame:
    """Read delimited text with quoted line breaks and doubled quotes, all columns as text.

    A leading byte-order mark is dropped from the first header name. Empty text and ``na_words``
    become null. With ``schema`` the text columns are cast to its types. Multi-line CSV files are
    not splittable, so the result is repartitioned (``partitions``) for the stages that follow.
    ``row_index`` names a dense file-order row number to add (see :func:`with_file_order`).
    """
    reader = (spark.read.option("header", header).option("sep", sep).option("multiLine", True)
              .option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("encoding", "UTF-8").option("inferSchema", False))
    df = reader.csv(path)
    if row_index:
        df = with_file_order(df, row_index)
    renames = {c: c.lstrip(BOM) for c in df.columns if c.startswith(BOM)}
    if renames:
        df = df.withColumnsRenamed(renames)
    if not header and columns:
        df = df.toDF(*columns, *([row_index] if row_index else []))
    na = list(na_words)
    df = df.select(*[F.col(c) if c == row_index else
                     F.when((F.col(f"`{c}`") == "") | F.col(f"`{c}`").isin(*na), None)
                     .otherwise(F.col(f"`{c}`")).alias(c) for c in df.columns])
    if schema is not None:
        df = df.select(*([row_index] if row_index else []),
                       *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if partitions:
        df = df.repartition(partitions)
    return df


def write_jsonl(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: Sequence[str] = ()) -> None:
    """One JSON object per line, UTF-8 text unescaped; null fields are left out of the record."""
    w = df.write.mode(mode).option("ignoreNullFields", True).option("encoding", "UTF-8")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)


def read_jsonl(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("encoding", "UTF-8").json(path)



def write_submission(df: DataFrame, path: str, id_col: str = "id", answer_col: str = "answer",
                     names: tuple[str, str] = ("ID", "answer")) -> None:
    """Write one two-column CSV sorted by ID: numerically when every ID is an integer, else as text.

    A submission is one file by definition, so one task sorts its two short columns and writes them.
    """
    ids = df.select(F.col(id_col).cast("string").alias("_id"), F.col(answer_col).alias("_ans"))
    ids = ids.withColumn("_num", F.expr("try_cast(_id as bigint)"))
    all_int = ids.agg(F.bool_and(F.col("_num").isNotNull() & F.col("_id").rlike(r"^[+-]?[0-9]+$"))
                      .alias("_all_int"))
    ordered = (ids.crossJoin(F.broadcast(all_int))
               .withColumn("_k_num", F.when(F.col("_all_int"), F.col("_num")))
               .repartition(1).sortWithinPartitions("_k_num", "_id")
               .select(F.col("_id").alias(names[0]), F.col("_ans").alias(names[1])))
    write_bank_csv(ordered, path, header=True, single_file=True)


def write_details(df: DataFrame, path: str, bom: bool = True, only_unparsed: bool = False,
                  predicted_col: str = "predicted") -> None:
    """Per-question audit table as CSV, optionally only the rows without a predicted letter."""
    out = df.filter(F.col(predicted_col).isNull()) if only_unparsed else df
    write_bank_csv(out, path, header=True, bom=bom, single_file=True)


REQUIRED_RECORD_KEYS = ("question", "options", "answer")


def audit_json_lines(df: DataFrame, col: str = "line") -> DataFrame:
    """Label each option-record line: 'empty', 'bad_json', 'missing_field', 'bad_answer' or null."""
    line = F.col(col)
    answer = F.from_json(line, "answer string", STRICT_JSON)["answer"]
    keys = F.json_object_keys(line)
    complete = F.size(F.array_intersect(keys, F.array(*map(F.lit, REQUIRED_RECORD_KEYS)))) == len(REQUIRED_RECORD_KEYS)
    reason = (F.when(strip_ws(empty_if_null(col)) == "", "empty").when(~is_json_object(line), "bad_json")
               .when(~F.coalesce(complete, F.lit(False)), "missing_field").when(~is_letter(answer), "bad_answer"))
    return df.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())
