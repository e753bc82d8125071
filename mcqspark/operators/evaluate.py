"""Scoring model runs: reply selection, predictions, accuracy, confusion, reports and logs.

Every report takes ``by`` through the run column so one job scores many runs at once. Totals
that do not depend on the run (labelled items per topic, per expected letter) are aggregated once
from the labels and paired with each run's aggregated counts, so no job materialises a
run x item grid just to count unanswered items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mcqspark.functions.extract import letter_from_text, profile_text
from mcqspark.functions.letters import LETTERS, first_letter
from mcqspark.functions.text import cut, empty_if_null, strip_ws
from mcqspark.operators.common import null_safe_join, safe_ratio


def chosen_replies(replies: DataFrame, sample_no: int | None = 0) -> DataFrame:
    """One reply per (run_id, item_id): among successful replies (null error) with the given
    ``sample_no``, the latest attempt, then the smallest reply_id.

    The ``row_number() == 1`` filter lets Spark insert a partial group limit before the shuffle,
    so duplicate deliveries are dropped map-side.
    """
    r = replies.filter(F.col("error").isNull())
    if sample_no is not None:
        r = r.filter(F.col("sample_no") == sample_no)
    w = Window.partitionBy("run_id", "item_id").orderBy(F.desc("attempt"), F.asc("reply_id"))
    return r.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def run_predictions(replies: DataFrame, **more: Column) -> DataFrame:
    """Chosen reply per (run_id, item_id) and its predicted letter (first A-D by position).

    The letter, and whatever ``more`` derives from a reply, is taken before the replies are chosen,
    so no response text is shuffled.
    """
    short = replies.select("run_id", "item_id", "reply_id", "error", "sample_no", "attempt",
                           first_letter("response").alias("predicted"), *[c.alias(n) for n, c in more.items()])
    return chosen_replies(short).select("run_id", "item_id", "reply_id", "predicted", *more)


def with_extraction(df: DataFrame, profile: str, col: str = "response",
                    default: str | None = None) -> DataFrame:
    """Add ``predicted`` and ``rule`` under an extraction profile, and ``submitted`` if ``default``."""
    out = (df.withColumn("_xt", profile_text(col, profile))
             .withColumn("_x", letter_from_text("_xt", profile))
             .withColumn("predicted", F.col("_x.letter"))
             .withColumn("rule", F.col("_x.rule"))
             .drop("_xt", "_x"))
    if default is not None:
        out = out.withColumn("submitted", F.coalesce("predicted", F.lit(default)))
    return out


def run_list(replies: DataFrame) -> DataFrame:
    return replies.select("run_id").distinct()


def score_runs(replies: DataFrame, answer_key: DataFrame, preds: DataFrame | None = None) -> DataFrame:
    """Per run: labelled items, answered items, correct items, and both accuracies.

    ``preds`` may hold the replies' :func:`run_predictions` if they are at hand.
    """
    preds = preds or run_predictions(replies)
    key = answer_key.select("item_id", F.col("answer").alias("expected"))
    per_run = (preds.join(key, "item_id")
                    .groupBy("run_id")
                    .agg(F.count_if(F.col("predicted").isNotNull()).alias("n_predicted"),
                         F.count_if(F.col("predicted") == F.col("expected")).alias("n_correct")))
    n_lab = key.agg(F.count(F.lit(1)).alias("n_labelled"))
    return (run_list(replies).join(per_run, "run_id", "left").crossJoin(n_lab)
            .select("run_id", "n_labelled",
                    F.coalesce("n_predicted", F.lit(0)).alias("n_predicted"),
                    F.coalesce("n_correct", F.lit(0)).alias("n_correct"))
            .withColumn("accuracy_all", safe_ratio(F.col("n_correct"), F.col("n_labelled")))
            .withColumn("accuracy_answered", safe_ratio(F.col("n_correct"), F.col("n_predicted"))))


def labelled_items(answer_key: DataFrame, test_items: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Answer-key rows whose item is a test item, with the expected letter and test-item columns."""
    cols = ["item_id"] + [c for c in extra if c != "item_id"]
    return (answer_key.select("item_id", F.col("answer").alias("expected"))
            .join(test_items.select(*cols), "item_id"))


def accuracy_by(replies: DataFrame, labelled: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Per run and ``dims`` value: labelled items ``n``, answered, correct (null dims compare equal).

    ``labelled`` has item_id, expected and ``dims``. Item totals come from the labels alone; the
    per-run counts from the join with predictions; the two meet on small aggregates.
    """
    dims = list(dims)
    preds = run_predictions(replies)
    totals = labelled.groupBy(*dims).agg(F.count(F.lit(1)).alias("n"))
    counts = (preds.join(labelled, "item_id")
                   .groupBy("run_id", *dims)
                   .agg(F.count_if(F.col("predicted").isNotNull()).alias("n_answered"),
                        F.count_if(F.col("predicted") == F.col("expected")).alias("n_correct")))
    grid = run_list(replies).crossJoin(totals)
    out = null_safe_join(grid, counts, ["run_id"] + dims, "left")
    return (out.withColumn("n_answered", F.coalesce("n_answered", F.lit(0)).cast("bigint"))
               .withColumn("n_correct", F.coalesce("n_correct", F.lit(0)).cast("bigint"))
               .withColumn("n_unparsed", F.col("n") - F.col("n_answered")))


def answer_distribution(replies: DataFrame, none_label: str = "none", preds: DataFrame | None = None) -> DataFrame:
    """Count and share per predicted letter per run, with zero rows and a ``none`` bucket."""
    preds = preds or run_predictions(replies)
    counted = (preds.withColumn("letter", F.coalesce("predicted", F.lit(none_label)))
                    .groupBy("run_id", "letter").agg(F.count(F.lit(1)).alias("n")))
    letters = preds.sparkSession.createDataFrame([(x,) for x in LETTERS + [none_label]], ["letter"])
    runs = preds.select("run_id").distinct()
    grid = runs.crossJoin(F.broadcast(letters))
    out = grid.join(counted, ["run_id", "letter"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    total = Window.partitionBy("run_id")
    return out.withColumn("share", safe_ratio(F.col("n"), F.sum("n").over(total)))


def confusion_cells(replies: DataFrame, answer_key: DataFrame, none_label: str = "none",
                    preds: DataFrame | None = None) -> DataFrame:
    """Per run, labelled items by (expected, predicted), 'none' when unanswered; cells with n > 0."""
    preds = (preds or run_predictions(replies)).filter(F.col("predicted").isNotNull())
    key = answer_key.select("item_id", F.col("answer").alias("expected"))
    answered = (preds.join(key, "item_id").groupBy("run_id", "expected", "predicted")
                     .agg(F.count(F.lit(1)).alias("n")))
    per_expected = key.groupBy("expected").agg(F.count(F.lit(1)).alias("_total"))
    answered_by_exp = answered.groupBy("run_id", "expected").agg(F.sum("n").alias("_ans"))
    none = (run_list(replies).crossJoin(per_expected)
            .join(answered_by_exp, ["run_id", "expected"], "left")
            .select("run_id", "expected", F.lit(none_label).alias("predicted"),
                    (F.col("_total") - F.coalesce("_ans", F.lit(0))).alias("n")))
    return answered.unionByName(none).filter(F.col("n") > 0)


def confusion_matrix(replies: DataFrame, answer_key: DataFrame) -> DataFrame:
    cells = confusion_cells(replies, answer_key)
    w = Window.partitionBy("run_id").orderBy(F.desc("n"), F.asc("expected"), F.asc("predicted"))
    return cells.withColumn("rank", F.row_number().over(w))


def classification_report(replies: DataFrame, answer_key: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per letter and run, plus macro and weighted averages."""
    cells = confusion_cells(replies, answer_key)
    per_letter = []
    for L in LETTERS:
        tp = F.sum(F.when((F.col("expected") == L) & (F.col("predicted") == L), F.col("n")).otherwise(0))
        pred_n = F.sum(F.when(F.col("predicted") == L, F.col("n")).otherwise(0))
        sup = F.sum(F.when(F.col("expected") == L, F.col("n")).otherwise(0))
        per_letter += [tp.alias(f"tp_{L}"), pred_n.alias(f"pn_{L}"), sup.alias(f"sup_{L}")]
    agg = cells.groupBy("run_id").agg(*per_letter)
    rows = []
    for L in LETTERS:
        p = safe_ratio(F.col(f"tp_{L}"), F.col(f"pn_{L}"))
        r = safe_ratio(F.col(f"tp_{L}"), F.col(f"sup_{L}"))
        agg = agg.withColumn(f"p_{L}", p).withColumn(f"r_{L}", r)
        agg = agg.withColumn(f"f_{L}", safe_ratio(2 * F.col(f"p_{L}") * F.col(f"r_{L}"),
                                                  F.col(f"p_{L}") + F.col(f"r_{L}")))
        rows.append(F.struct(F.lit(L).alias("label"), F.col(f"p_{L}").alias("precision"),
                             F.col(f"r_{L}").alias("recall"), F.col(f"f_{L}").alias("f1"),
                             F.col(f"sup_{L}").cast("bigint").alias("support")))
    total = sum((F.col(f"sup_{L}") for L in LETTERS[1:]), F.col(f"sup_{LETTERS[0]}"))

    def mean(kind: str):
        return sum((F.col(f"{kind}_{L}") for L in LETTERS[1:]), F.col(f"{kind}_{LETTERS[0]}")) / len(LETTERS)

    def weighted(kind: str):
        s = sum((F.col(f"{kind}_{L}") * F.col(f"sup_{L}") for L in LETTERS[1:]),
                F.col(f"{kind}_{LETTERS[0]}") * F.col(f"sup_{LETTERS[0]}"))
        return safe_ratio(s, total)

    rows.append(F.struct(F.lit("macro avg").alias("label"), mean("p").alias("precision"),
                         mean("r").alias("recall"), mean("f").alias("f1"),
                         total.cast("bigint").alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("label"), weighted("p").alias("precision"),
                         weighted("r").alias("recall"), weighted("f").alias("f1"),
                         total.cast("bigint").alias("support")))
    return agg.select("run_id", F.explode(F.array(*rows)).alias("s")).select("run_id", "s.*")


def error_examples(replies: DataFrame, labelled: DataFrame, k: int = 5, max_chars: int = 100) -> DataFrame:
    """The first ``k`` wrong or unanswered labelled items per run, ordered by item_id.

    ``labelled`` has item_id, expected and question. Items that a run did not answer are all runs
    less those that answered the item, so answered items are never paired with every run. Texts
    are joined to the few rows that are left.
    """
    preds = run_predictions(replies, response=F.substring("response", 1, max_chars))
    expected = labelled.select("item_id", "expected")
    wrong = (preds.join(expected, "item_id").where("predicted is null or predicted <> expected")
                  .select("run_id", "item_id", "expected", "predicted", "response"))
    runs = replies.agg(F.collect_set("run_id").alias("_runs"))
    answered = preds.groupBy("item_id").agg(F.collect_set("run_id").alias("_answered"))
    silent = (expected.join(answered, "item_id", "left").crossJoin(runs)
                      .withColumn("run_id", F.explode(F.array_except("_runs", F.coalesce("_answered", F.array()))))
                      .select("run_id", "item_id", "expected", F.lit(None).cast("string").alias("predicted"),
                              F.lit(None).cast("string").alias("response")))
    w = Window.partitionBy("run_id").orderBy("item_id")
    first = wrong.unionByName(silent).withColumn("k", F.row_number().over(w)).filter(F.col("k") <= k)
    return (first.join(labelled.select("item_id", F.substring("question", 1, max_chars).alias("question")), "item_id")
                 .select("run_id", "k", "item_id", "expected", "predicted", "question", "response"))


def extraction_report(replies: DataFrame, profile: str = "zh_last") -> DataFrame:
    """Per run, the share of chosen replies each rule decided, and the unparsed reasons."""
    blank = strip_ws(empty_if_null("response")) == ""
    ruled = with_extraction(replies, profile).withColumn(
        "rule", F.when(F.col("predicted").isNotNull(), F.col("rule"))
                 .when(blank, "empty").otherwise("no_letter"))
    # Only the rule's name goes through the shuffle that chooses among replies.
    labelled = chosen_replies(ruled.select("run_id", "item_id", "reply_id", "error", "sample_no", "attempt", "rule"))
    counts = labelled.groupBy("run_id", "rule").agg(F.count(F.lit(1)).alias("n"))
    run_w = Window.partitionBy("run_id")
    unparsed = F.col("rule").isin("empty", "no_letter")
    n_unparsed = F.sum(F.when(unparsed, F.col("n")).otherwise(0)).over(run_w)
    return (counts.withColumn("share", safe_ratio(F.col("n"), F.sum("n").over(run_w)))
                  .withColumn("share_of_unparsed",
                              F.when(unparsed, safe_ratio(F.col("n"), n_unparsed, None))))


def ensemble_vote(replies: DataFrame) -> DataFrame:
    """Majority letter per item across runs (ties to the earlier letter) and the agreement rate."""
    votes = (run_predictions(replies).filter(F.col("predicted").isNotNull())
             .groupBy("item_id", "predicted").agg(F.count(F.lit(1)).alias("_v")))
    best = F.min(F.struct((-F.col("_v")).alias("neg"), F.col("predicted").alias("letter")))
    per_item = votes.groupBy("item_id").agg(best.alias("_best"), F.sum("_v").alias("n_votes"))
    return per_item.select("item_id", F.col("_best.letter").alias("answer"),
                           F.col("n_votes").cast("bigint").alias("n_votes"),
                           safe_ratio(-F.col("_best.neg"), F.col("n_votes")).alias("agreement"))


def tag_cooccurrence(tags: DataFrame) -> DataFrame:
    """Frequency of each tag and each unordered tag pair per reply, over distinct tagged replies.

    Tags are de-duplicated per reply before the self-join, so pairs per reply are bounded by the
    tag vocabulary, not by how many tag rows a reply has.
    """
    t = (tags.select("reply_id", F.lower(strip_ws("tag")).alias("tag")).distinct())
    a, b = t.alias("a"), t.alias("b")
    pairs = (a.join(b, (F.col("a.reply_id") == F.col("b.reply_id")) & (F.col("a.tag") < F.col("b.tag")))
              .select(F.col("a.tag").alias("tag_a"), F.col("b.tag").alias("tag_b"))
              .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_replies")))
    singles = (t.groupBy(F.col("tag").alias("tag_a"))
                .agg(F.count(F.lit(1)).alias("n_replies"))
                .withColumn("tag_b", F.lit(None).cast("string")))
    n_tagged = t.agg(F.countDistinct("reply_id").alias("_r"))
    return (singles.unionByName(pairs).crossJoin(n_tagged)
            .select("tag_a", "tag_b", "n_replies", safe_ratio(F.col("n_replies"), F.col("_r")).alias("share")))


def tag_rates_by_run(tags: DataFrame, replies: DataFrame) -> DataFrame:
    """Per run and review tag: replies carrying the tag, and their share of the run's replies and of
    its reviewed (tagged) replies. Tags are normalised as in :func:`tag_cooccurrence`.

    Tags meet replies on reply_id (one row per tagged reply and tag); run totals are aggregates of
    their own, so no run is paired with its whole reply list.
    """
    t = tags.select("reply_id", F.lower(strip_ws("tag")).alias("tag")).distinct()
    tagged = t.join(replies.select("reply_id", "run_id"), "reply_id")
    per_tag = tagged.groupBy("run_id", "tag").agg(F.count(F.lit(1)).alias("n_tagged"))
    reviewed = tagged.groupBy("run_id").agg(F.countDistinct("reply_id").alias("n_reviewed"))
    totals = replies.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_replies"))
    return (per_tag.join(reviewed, "run_id").join(totals, "run_id")
                   .select("run_id", "tag", "n_tagged", "n_reviewed", "n_replies",
                           safe_ratio(F.col("n_tagged"), F.col("n_replies")).alias("share_of_replies"),
                           safe_ratio(F.col("n_tagged"), F.col("n_reviewed")).alias("share_of_reviewed")))


def run_progress(replies: DataFrame) -> DataFrame:
    """Per run and hour: units finished, running total, percent done, rate and time left."""
    units = (replies.groupBy("run_id", "item_id", "sample_no")
                    .agg(F.min(F.when(F.col("error").isNull(), F.col("finished_at"))).alias("done_at")))
    totals = units.groupBy("run_id").agg(F.count(F.lit(1)).alias("total"))
    starts = replies.groupBy("run_id").agg(F.min("started_at").alias("_start"))
    hourly = (units.filter(F.col("done_at").isNotNull())
                   .groupBy("run_id", F.date_trunc("hour", "done_at").cast("timestamp_ntz").alias("hour"))
                   .agg(F.count(F.lit(1)).alias("n_done")))
    w = Window.partitionBy("run_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("hour") + F.expr("INTERVAL 1 HOUR")
    elapsed = F.greatest(F.lit(0.001),
                         (F.unix_micros(F.to_timestamp(end)) - F.unix_micros(F.to_timestamp("_start"))) / 1e6)
    return (hourly.join(totals, "run_id").join(starts, "run_id")
            .withColumn("cum_done", F.sum("n_done").over(w))
            .withColumn("pct", 100.0 * F.col("cum_done") / F.col("total"))
            .withColumn("rate", F.col("cum_done") / elapsed)
            .withColumn("eta_seconds", (F.col("total") - F.col("cum_done")) / F.col("rate"))
            .select("run_id", "hour", "n_done", "cum_done", "total", "pct", "rate", "eta_seconds"))


def _micros(ts: str) -> Column:
    return F.unix_micros(F.col(ts).cast("timestamp"))


def run_latency(replies: DataFrame, by: Sequence[str] = ("run_id", "model"),
                quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per run and model: replies, failed calls, call latency (mean and quantiles) and throughput.

    Latency is ``finished_at - started_at`` in seconds. Quantiles are ``percentile_approx`` with
    ``accuracy`` (rank error at most n / accuracy): a bounded sketch per group, merged map-side,
    where exact quantiles would hold all of a group's latencies in one task. Throughput is replies
    per second over the run's span, first start to last finish.
    """
    by = list(by)
    lat = (_micros("finished_at") - _micros("started_at")) / F.lit(1e6)
    qs = F.percentile_approx(lat, list(quantiles), accuracy)
    agg = (replies.groupBy(*by)
                  .agg(F.count(F.lit(1)).alias("n_replies"),
                       F.count_if(F.col("error").isNotNull()).alias("n_errors"),
                       F.avg(lat).alias("mean_latency_s"), qs.alias("_q"),
                       ((F.max(_micros("finished_at")) - F.min(_micros("started_at"))) / F.lit(1e6))
                       .alias("span_s")))
    names = [f"p{round(q * 100):02d}_latency_s" for q in quantiles]
    return agg.select(*by, "n_replies", "n_errors",
                      safe_ratio(F.col("n_errors"), F.col("n_replies")).alias("error_rate"),
                      "mean_latency_s", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "span_s",
                      safe_ratio(F.col("n_replies"), F.col("span_s"), None).alias("replies_per_s"))


def best_checkpoints(log: DataFrame, metric: str = "accuracy", maximize: bool = True) -> DataFrame:
    """Mark evaluations that strictly beat every earlier one in their run, and the run's best step.

    The running best starts at 0 for a maximised metric. Repeated identical log lines count once;
    several lines for one (run, step) keep the best value.
    """
    base = log.filter(F.col(metric).isNotNull())
    agg = F.max(metric) if maximize else F.min(metric)
    per_step = base.groupBy("run_id", "step").agg(agg.alias(metric))
    prior = Window.partitionBy("run_id").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    if maximize:
        running = F.coalesce(F.max(metric).over(prior), F.lit(0.0))
        new_best = F.col(metric) > F.greatest(running, F.lit(0.0))
        order = [F.desc(metric), F.asc("step")]
    else:
        running = F.min(metric).over(prior)
        new_best = running.isNull() | (F.col(metric) < running)
        order = [F.asc(metric), F.asc("step")]
    best = Window.partitionBy("run_id").orderBy(*order)
    return (per_step.withColumn("is_new_best", new_best)
                    .withColumn("is_best", F.row_number().over(best) == 1))


def eval_log_trends(log: DataFrame) -> DataFrame:
    """Per run: evaluations, first and last step and accuracy, lowest loss, final distribution."""
    base = log
    value = F.struct(F.col("accuracy"), F.col("eval_loss"), F.col("distribution"))
    order = F.struct(F.col("logged_at"), F.col("accuracy"), F.col("eval_loss"), F.col("epoch"))
    per_step = (base.groupBy("run_id", "step").agg(F.max_by(value, order).alias("_l"))
                    .select("run_id", "step", "_l.accuracy", "_l.eval_loss", "_l.distribution"))
    return (per_step.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("n_evals"),
                 F.min("step").alias("first_step"), F.max("step").alias("last_step"),
                 F.min_by("accuracy", "step").alias("first_acc"),
                 F.max_by("accuracy", "step").alias("last_acc"),
                 F.min("eval_loss").alias("min_loss"),
                 F.max_by("distribution", "step").alias("last_distribution")))


def details(replies: DataFrame, labelled: DataFrame, run_id: str, max_chars: int = 200) -> DataFrame:
    """Per labelled item of one run: expected, predicted, correctness and a shortened response."""
    preds = run_predictions(replies.filter(F.col("run_id") == run_id), response=cut("response", max_chars))
    return (labelled.join(preds.select("item_id", "predicted", "response"), "item_id", "left")
            .select("item_id", "question", "expected", "predicted",
                    F.coalesce(F.col("predicted") == F.col("expected"), F.lit(False)).alias("correct"), "response"))
