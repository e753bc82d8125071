"""Submissions and resumable inference bookkeeping: checkpoints, pending items, gap filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mcqspark.functions.letters import LETTERS, first_letter, is_letter
from mcqspark.operators.common import ordered_position

INTEGER_TEXT = r"^[+-]?[0-9]+$"


def latest_per_ref(checkpoints: DataFrame, run_id: str, key: str = "item_ref") -> DataFrame:
    """One checkpoint row per ``key`` of a run: the latest saved_at, then the greatest ckpt_row."""
    ck = checkpoints.filter(F.col("run_id") == run_id)
    order = F.struct(F.col("saved_at"), F.col("ckpt_row"))
    value = F.struct(F.col("item_ref"), F.col("answer"), F.col("ckpt_row"), F.col("saved_at"))
    return (ck.groupBy(key).agg(F.max_by(value, order).alias("_v"))
              .select(key, *[F.col(f"_v.{c}").alias(c) for c in ("answer", "ckpt_row", "saved_at")
                             if c != key]))


def checkpoint_predictions(checkpoints: DataFrame, run_id: str) -> DataFrame:
    """(item_id, answer) from a run's checkpoint: item refs that are integers, optionally '.0'."""
    ck = (checkpoints.filter(F.col("run_id") == run_id)
          .filter(F.col("item_ref").rlike(r"^[+-]?[0-9]+(\.0)?$"))
          .withColumn("item_id", F.regexp_replace("item_ref", r"\.0$", "").try_cast("bigint")))
    return latest_per_ref(ck, run_id, key="item_id").select("item_id", "answer")


def complete_submission(item_ids: DataFrame, predictions: DataFrame, default: str = "X") -> DataFrame:
    """One row per test item (its prediction, or ``default``) plus extra predicted items.

    ``filled`` tells where the default was used. A full outer join on item_id keeps both sides.
    """
    ids = item_ids.select("item_id").distinct().withColumn("_t", F.lit(True))
    return (ids.join(predictions.select("item_id", F.col("answer").alias("_p")), "item_id", "full")
               .select("item_id", F.coalesce("_p", F.lit(default)).alias("answer"),
                       F.col("_p").isNull().alias("filled")))


def default_invalid(df: DataFrame, col: str = "answer", default: str = "A") -> DataFrame:
    """Replace values outside A-D with ``default``; ``repaired`` marks the replaced rows."""
    ok = is_letter(col)
    return (df.withColumn("repaired", ~ok)
              .withColumn(col, F.when(ok, F.col(col)).otherwise(F.lit(default))))


def constant_baseline(items: DataFrame, letter: str = "A") -> DataFrame:
    """The same letter for every item: a floor to compare real runs against."""
    return items.select("item_id", F.lit(letter).alias("answer"))


def pending_items(items: DataFrame, checkpoints: DataFrame, run_id: str) -> DataFrame:
    """Test items whose ID, as plain decimal text, is not an item_ref of the run's checkpoint.

    A left anti join: Spark broadcasts the finished set when it is small and sort-merges
    otherwise, choosing at runtime.
    """
    done = (checkpoints.filter(F.col("run_id") == run_id)
            .select(F.col("item_ref").alias("_ref")).distinct())
    return (items.withColumn("_ref", F.col("item_id").cast("string"))
                 .join(done, "_ref", "left_anti").drop("_ref"))


def submission_checks(sub: DataFrame) -> DataFrame:
    """Per run: bad answers, order breaks, duplicate rows and IDs, and whether IDs run 1..N.

    ``sub`` has run_id, position (1-based order within the run), id (text) and answer. IDs are
    compared as integers when every ID of the run is an integer, otherwise as text. The previous
    row is found by joining on ``position - 1`` rather than a global ``lag``.
    """
    s = sub.withColumn("_int", F.when(F.col("id").rlike(INTEGER_TEXT), F.expr("try_cast(id as bigint)")))
    flags = s.groupBy("run_id").agg(F.bool_and(F.col("_int").isNotNull()).alias("_all_int"))
    prev = s.select("run_id", (F.col("position") + 1).alias("position"),
                    F.col("id").alias("_pid"), F.col("_int").alias("_pint"))
    pairs = (s.join(prev, ["run_id", "position"]).join(flags, "run_id")
              .withColumn("_break", F.when(F.col("_all_int"), F.col("_int") < F.col("_pint"))
                                     .otherwise(F.col("id") < F.col("_pid"))))
    breaks = pairs.groupBy("run_id").agg(F.count_if("_break").alias("n_order_breaks"))
    base = (s.groupBy("run_id")
             .agg(F.count(F.lit(1)).alias("n_rows"),
                  F.count_if(~is_letter("answer")).alias("n_bad_answer"),
                  F.count_distinct("id", "answer").alias("_dpairs"),
                  F.count_distinct("id").alias("_dids"),
                  F.count_distinct("_int").alias("_dint"),
                  F.min("_int").alias("_min"), F.max("_int").alias("_max"),
                  F.bool_and(F.col("_int").isNotNull()).alias("_all_int")))
    out = (base.join(breaks, "run_id", "left")
           .withColumn("n_order_breaks", F.coalesce("n_order_breaks", F.lit(0)))
           .withColumn("n_duplicate_rows", F.col("n_rows") - F.col("_dpairs"))
           .withColumn("n_duplicate_ids", F.col("n_rows") - F.col("_dids"))
           .withColumn("ids_dense", F.col("_all_int") & (F.col("_dint") == F.col("n_rows"))
                       & (F.col("_min") == 1) & (F.col("_max") == F.col("n_rows"))
                       & (F.col("_dids") == F.col("n_rows"))))
    valid = ((F.col("n_bad_answer") == 0) & (F.col("n_order_breaks") == 0)
             & (F.col("n_duplicate_rows") == 0) & (F.col("n_duplicate_ids") == 0) & F.col("ids_dense"))
    return out.withColumn("valid", valid).select(
        "run_id", "n_rows", "n_bad_answer", F.col("n_order_breaks").cast("bigint").alias("n_order_breaks"),
        "n_duplicate_rows", "n_duplicate_ids", "ids_dense", "valid")


def checkpoint_as_submission(checkpoints: DataFrame) -> DataFrame:
    """Each run's checkpoint rows in saved order as a submission: position, id (item_ref), answer.

    Positions are numbered without a per-run window (see :func:`ordered_position`), so a run that
    holds most of the checkpoint table is still spread over many tasks.
    """
    rows = checkpoints.select("run_id", "saved_at", "ckpt_row", F.col("item_ref").alias("id"), "answer")
    return ordered_position(rows, ["run_id"], ["saved_at", "ckpt_row"]).select(
        "run_id", "position", "id", "answer")


def file_checks(lines: DataFrame, header: str) -> DataFrame:
    """Per ``file_name`` of ``lines`` (``line_id``, ``line_no``, ``line``): is it fit to be submitted?

    The first line is the header; a good line after it is an id of up to 18 digits, a comma and a
    letter A-D. Order, repeats and gaps are judged over the ids of good lines.
    """
    placed = ordered_position(lines.select("file_name", "line_no", "line_id", "line"), ["file_name"], ["line_no", "line_id"])
    data = F.col("position") > 1
    good = data & F.col("line").rlike(r"^[0-9]{1,18},[ABCD]\z")
    judged = placed.withColumn("good", good).withColumn("id", F.when(good, F.substring_index("line", ",", 1).cast("bigint")))
    before = F.last("id", ignorenulls=True).over(
        Window.partitionBy("file_name").orderBy("position").rowsBetween(Window.unboundedPreceding, -1))
    starts = (F.col("position") == 1) & (F.regexp_replace("line", "^\ufeff", "") == header)
    counted = judged.withColumn("before", before).groupBy("file_name").agg(
        F.bool_or(starts).alias("header_ok"), F.count_if(data).alias("n_rows"),
        F.count_if(data & ~F.col("good")).alias("n_bad"), F.count_if(F.col("id") < F.col("before")).alias("n_order_breaks"),
        (F.count("id") - F.count_distinct("id")).alias("n_repeats"), F.count_distinct("id").alias("_ids"),
        F.min("id").alias("_low"), F.max("id").alias("_high"))
    full = (F.col("_ids") == F.col("n_rows")) & (F.col("_low") == 1) & (F.col("_high") == F.col("n_rows"))
    faults = F.col("n_bad") + F.col("n_order_breaks") + F.col("n_repeats")
    return (counted.withColumn("ids_dense", (F.col("n_rows") == 0) | F.coalesce(full, F.lit(False)))
                   .withColumn("valid", F.col("header_ok") & F.col("ids_dense") & (F.col("n_rows") > 0) & (faults == 0))
                   .drop("_ids", "_low", "_high"))


ITEM_REF_TEXT = r"^[+-]?[0-9]+(\.0)?$"


def checkpoint_audit(checkpoints: DataFrame, items: DataFrame) -> DataFrame:
    """Per run: the health of its resumable-inference checkpoint before it is merged or submitted.

    Rows, distinct item refs, refs saved more than once, refs saved with different answers,
    refs that name no test item (not an integer, optionally with '.0', or not in ``items``),
    rows whose answer is not a letter A-D (placeholders), and test items with no row yet. Counts
    per (run, ref) are aggregated first, so a run's rows never meet in one task.
    """
    ck = checkpoints.withColumn(
        "_item", F.when(F.col("item_ref").rlike(ITEM_REF_TEXT),
                        F.regexp_replace("item_ref", r"\.0$", "").try_cast("bigint")))
    # A ref is the item it names ('100001' and '100001.0' are one), or its text when it names none.
    ck = ck.withColumn("_ref", F.coalesce(F.col("_item").cast("string"), F.col("item_ref")))
    per_ref = (ck.groupBy("run_id", "_ref", "_item")
                 .agg(F.count(F.lit(1)).alias("_rows"), F.countDistinct("answer").alias("_answers"),
                      F.count_if(~is_letter("answer")).alias("_placeholders")))
    known = items.select(F.col("item_id").alias("_item")).distinct().withColumn("_known", F.lit(True))
    refs = per_ref.join(known, "_item", "left")
    per_run = (refs.groupBy("run_id")
                   .agg(F.sum("_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_refs"),
                        F.count_if(F.col("_rows") > 1).alias("n_repeated_refs"),
                        F.count_if(F.col("_answers") > 1).alias("n_conflicting_refs"),
                        F.count_if(F.col("_known").isNull()).alias("n_unknown_refs"),
                        F.sum("_placeholders").alias("n_placeholder_rows"),
                        F.countDistinct(F.when(F.col("_known"), F.col("_item"))).alias("_covered")))
    n_items = items.agg(F.countDistinct("item_id").alias("_n_items"))
    return per_run.crossJoin(n_items).select(
        "run_id", F.col("n_rows").cast("bigint"), "n_refs", "n_repeated_refs", "n_conflicting_refs",
        "n_unknown_refs", F.col("n_placeholder_rows").cast("bigint"),
        (F.col("_n_items") - F.col("_covered")).alias("n_missing_items"))


__all__ = ["LETTERS", "latest_per_ref", "checkpoint_predictions", "complete_submission",
           "default_invalid", "constant_baseline", "pending_items", "submission_checks",
           "checkpoint_as_submission", "checkpoint_audit"]
