"""Classification metrics from one pass over (actual, predicted) rows.

Every metric derives from the confusion counts, so the prediction rows are aggregated once per grouping
(``groupBy(keys, actual, predicted).count()``, combined map-side); the rest works on the tiny cell table.
Zero cells come from a generated grid (``sequence`` + ``explode`` per group), never from a join of
the data with itself. Division uses ``try_divide`` so 0/0 becomes 0 under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickersift.operators.votes import NUM_CLASSES, log_softmax_at


def _ratio(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def confusion_cells(rows: DataFrame, keys=(), actual: str = "actual", predicted: str = "predicted",
                    num_classes: int = NUM_CLASSES, groups: DataFrame | None = None) -> DataFrame:
    """Counts per (keys, actual, predicted), every cell of the K x K grid included (zero cells as 0).

    ``groups`` names groups that get their cells even if ``rows`` has nothing of them."""
    keys = list(keys)
    counts = rows.groupBy(*keys, F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("posts"))
    return all_cells(counts, keys, num_classes, groups)


def all_cells(counts: DataFrame, keys=(), num_classes: int = NUM_CLASSES, groups: DataFrame | None = None) -> DataFrame:
    """``counts`` (keys, actual, predicted, posts) with the cells that it lacks, as 0."""
    keys = list(keys)
    if groups is None:
        groups = counts.select(*keys).distinct() if keys else counts.sparkSession.range(1).select()
    codes = F.sequence(F.lit(0), F.lit(num_classes - 1))
    grid = (groups.select(*keys, F.explode(codes).alias("actual"))
            .select(*keys, "actual", F.explode(codes).alias("predicted")))
    return (grid.join(counts, keys + ["actual", "predicted"], "left")
            .select(*keys, "actual", "predicted", F.coalesce("posts", F.lit(0)).cast("long").alias("posts")))


def normalised_cells(cells: DataFrame, keys=()) -> DataFrame:
    """Each cell as a share (and percent) of its actual-class row; an empty row gives 0."""
    keys = list(keys)
    row_total = F.sum("posts").over(Window.partitionBy(*keys, "actual"))
    share = _ratio(F.col("posts"), row_total)
    return cells.select(*keys, "actual", "predicted", share.alias("share"), (share * 100.0).alias("pct"))


def class_report(cells: DataFrame, keys=()) -> DataFrame:
    """Precision, recall, F1, support per class and the group's accuracy, from confusion cells."""
    keys = list(keys)
    support = F.sum("posts").over(Window.partitionBy(*keys, "actual"))
    pred_total = F.sum("posts").over(Window.partitionBy(*keys, "predicted"))
    total = F.sum("posts").over(Window.partitionBy(*keys)) if keys else F.sum("posts").over(Window.partitionBy())
    correct_w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    correct = F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("posts")).otherwise(0)).over(correct_w)
    wide = cells.select(*keys, "actual", "predicted", "posts", support.alias("support"),
                        pred_total.alias("pred_total"), total.alias("total"), correct.alias("correct"))
    diag = wide.filter(F.col("actual") == F.col("predicted"))
    p = _ratio(F.col("posts"), F.col("pred_total"))
    r = _ratio(F.col("posts"), F.col("support"))
    out = diag.select(*keys, F.col("actual").alias("class"), p.alias("precision"), r.alias("recall"),
                      F.col("support").cast("long").alias("support"), "pred_total", F.col("posts").alias("tp"),
                      _ratio(F.col("correct"), F.col("total")).alias("accuracy"))
    f1 = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.select(*keys, "class", "precision", "recall", f1.alias("f1"), "support", "pred_total", "tp",
                      "accuracy")


def averaged_scores(report: DataFrame, keys=()) -> DataFrame:
    """Macro (plain mean over classes) and support-weighted precision, recall and F1 per group."""
    keys = list(keys)
    aggs = []
    for m in ("precision", "recall", "f1"):
        aggs.append(F.avg(m).alias(f"macro_{m}"))
    for m in ("precision", "recall", "f1"):
        aggs.append(_ratio(F.sum(F.col(m) * F.col("support")), F.sum("support")).alias(f"weighted_{m}"))
    return report.groupBy(*keys).agg(*aggs)


def balanced_accuracy(report: DataFrame, keys=()) -> DataFrame:
    """Mean recall over the classes with support; null when no class has support."""
    keys = list(keys)
    return report.groupBy(*keys).agg(F.avg(F.when(F.col("support") > 0, F.col("recall"))).alias("balanced_accuracy"))


def matthews(report: DataFrame, keys=()) -> DataFrame:
    """Multi-class Matthews correlation in doubles; 0 when the divisor is 0."""
    keys = list(keys)
    agg = report.groupBy(*keys).agg(
        F.sum("tp").cast("double").alias("c"), F.sum("support").cast("double").alias("s"),
        F.sum(F.col("pred_total").cast("double") * F.col("support")).alias("pt"),
        F.sum(F.col("pred_total").cast("double") ** 2).alias("pp"),
        F.sum(F.col("support").cast("double") ** 2).alias("tt"))
    den = F.sqrt((F.col("s") ** 2 - F.col("pp")) * (F.col("s") ** 2 - F.col("tt")))
    mcc = F.when(den == 0, F.lit(0.0)).otherwise(
        F.coalesce(F.try_divide(F.col("c") * F.col("s") - F.col("pt"), den), F.lit(0.0)))
    return agg.select(*keys, mcc.alias("mcc"))


def group_scores(report: DataFrame, keys) -> DataFrame:
    """accuracy, macro_f1, weighted_f1, balanced_accuracy and mcc per group, in long form."""
    keys = list(keys)
    acc = report.groupBy(*keys).agg(F.first("accuracy").alias("accuracy"))
    avg = averaged_scores(report, keys).select(*keys, "macro_f1", "weighted_f1")
    bal = balanced_accuracy(report, keys)
    mcc = matthews(report, keys)
    wide = acc.join(avg, keys).join(bal, keys).join(mcc, keys)
    metrics = ["accuracy", "macro_f1", "weighted_f1", "balanced_accuracy", "mcc"]
    return wide.unpivot(keys, metrics, "metric", "value")


def summarise_over(scores: DataFrame, keys, over: str = "fold") -> DataFrame:
    """Mean, population std, min, max and count of each metric across the ``over`` values of a group."""
    keys = list(keys)
    return scores.groupBy(*keys, "metric").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"), F.count_distinct(over).cast("int").alias(f"{over}s"))


def balanced_weights(counts: DataFrame, label: str = "label", n: str = "posts", boost: float = 1.2) -> DataFrame:
    """Balanced class weights N/(K*n_c), plus the two boosted modes, from a small per-class count table."""
    all_rows = Window.partitionBy()
    total = F.sum(n).over(all_rows)
    k = F.count(F.lit(1)).over(all_rows)
    plain = (total / (k * F.col(n))).alias("plain")
    out = counts.filter(F.col(n) > 0).select(label, F.col(n).cast("long").alias("posts"), plain,
                                             total.alias("_N"), k.alias("_K"))
    largest = F.max("plain").over(all_rows)
    out = out.select("*", largest.alias("_max"))
    half = F.when(F.col("plain") > F.col("_max") / 2, F.col("plain") * boost).otherwise(F.col("plain"))
    minority = F.when(F.col("posts") < F.col("_N") / F.col("_K"), F.col("plain") * boost).otherwise(F.col("plain"))
    return out.select(label, "posts", "plain", half.alias("boosted_half"), minority.alias("boosted_minority"))


def focal_loss(rows: DataFrame, keys=("member",), gamma: float = 2.0, label: str = "label",
               logits: str = "logits") -> DataFrame:
    """Focal loss and weighted cross-entropy per group, with balanced class weights per group.

    ce = -alpha_y * ln p_y; focal = mean((1 - exp(-ce))^gamma * ce); weighted_ce = sum(ce) / sum(alpha_y).
    The per-class weights form a small table (groups x classes), broadcast back to the rows.
    """
    keys = list(keys)
    counts = rows.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("n"))
    per_group = Window.partitionBy(*keys)
    alphas = counts.select(*keys, label, (F.sum("n").over(per_group) /
                                         (F.count(F.lit(1)).over(per_group) * F.col("n"))).alias("alpha"))
    scored = rows.join(F.broadcast(alphas), keys + [label])
    ce = (-F.col("alpha") * log_softmax_at(logits, F.col(label))).alias("ce")
    scored = scored.select(*keys, "alpha", ce)
    term = F.pow(1 - F.exp(-F.col("ce")), gamma) * F.col("ce")
    return scored.groupBy(*keys).agg(F.avg(term).alias("focal"),
                                     _ratio(F.sum("ce"), F.sum("alpha")).alias("weighted_ce"))
