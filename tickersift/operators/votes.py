"""Class probabilities from member scores, and weighted soft and hard votes.

Scores are arrays indexed by class code. Softmax and argmax are array expressions (``transform`` and
``aggregate``), so they run inside the projection that reads the scores. A vote is one hash aggregation
per post with one ``sum`` per class: partial sums combine map-side, and a post has only a few member rows,
so no key is hot. The member table (one row per ensemble member) is broadcast after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_CLASSES = 3
TIE_DECIMALS = 9
MAX_MEMBERS = 10_000


def softmax(logits) -> Column:
    """Softmax of a numeric array in doubles, shifted by the maximum for stability; null stays null."""
    x = F.transform(F.col(logits) if isinstance(logits, str) else logits, lambda v: v.cast("double"))
    m = F.array_max(x)
    e = F.transform(x, lambda v: F.exp(v - m))
    s = F.aggregate(e, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(e, lambda v: v / s)


def log_softmax_at(logits, index: Column) -> Column:
    """ln p[index] of the softmax of ``logits``, computed as x - max - ln(sum(exp(x - max)))."""
    x = F.transform(F.col(logits) if isinstance(logits, str) else logits, lambda v: v.cast("double"))
    m = F.array_max(x)
    lse = F.log(F.aggregate(x, F.lit(0.0), lambda acc, v: acc + F.exp(v - m)))
    return F.element_at(x, index + 1) - m - lse


def argmax(values, decimals: int | None = None) -> Column:
    """0-based index of the largest value, ties to the lowest index; values may be rounded first."""
    v = F.col(values) if isinstance(values, str) else values
    if decimals is not None:
        v = F.transform(v, lambda x: F.round(x, decimals))
    return (F.array_position(v, F.array_max(v)) - 1).cast("int")


def one_hot(cls: Column, num_classes: int = NUM_CLASSES) -> Column:
    return F.array(*[F.when(cls == k, 1.0).otherwise(0.0) for k in range(num_classes)])


def member_probabilities(outputs: DataFrame) -> DataFrame:
    """Softmax probabilities and argmax of each member score row; null logits give nulls."""
    probs = softmax("logits")
    return outputs.select("post_id", "member", "fold", probs.alias("probabilities"),
                          F.when(F.col("logits").isNotNull(), argmax("logits")).alias("argmax"))


def checked_members(members: DataFrame) -> DataFrame:
    """The member table, broadcast-ready once its row count is known to be small."""
    small = members.select("member", "weight")
    n = small.count()
    if n > MAX_MEMBERS:
        raise ValueError(f"{n} ensemble members; a vote expects at most {MAX_MEMBERS}")
    return F.broadcast(small)


def vote_probabilities(outputs: DataFrame, num_classes: int = NUM_CLASSES) -> Column:
    """A member's vote: softmax of its logits, or probability 1 on its predicted class without logits."""
    return F.when(F.col("logits").isNotNull(), softmax("logits")).otherwise(one_hot(F.col("predicted"), num_classes))


def soft_vote(outputs: DataFrame, members: DataFrame, keep_fold: bool = True,
              num_classes: int = NUM_CLASSES, with_members: bool = False) -> DataFrame:
    """Weighted mean of member probabilities per post, weights renormalised over the members present.

    ``outputs`` holds one row per (post_id, member). Returns post_id, [fold], probabilities, label and,
    with ``with_members``, the number of members that voted.
    """
    voted = outputs.join(checked_members(members), "member").select(
        "post_id", "fold", "weight", vote_probabilities(outputs, num_classes).alias("p"))
    sums = [F.sum(F.col("weight") * F.element_at("p", k + 1)).alias(f"s{k}") for k in range(num_classes)]
    agg = voted.groupBy("post_id").agg(F.sum("weight").alias("w"), F.min("fold").alias("fold"),
                                       F.count(F.lit(1)).alias("members"), *sums)
    probs = F.array(*[F.coalesce(F.try_divide(F.col(f"s{k}"), F.col("w")), F.lit(0.0)) for k in range(num_classes)])
    out = agg.select("post_id", "fold", probs.alias("probabilities"), "members")
    out = out.withColumn("label", argmax("probabilities", TIE_DECIMALS))
    if not with_members:
        out = out.drop("members")
    return out if keep_fold else out.drop("fold")


def hard_vote(outputs: DataFrame, members: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """Each member adds its weight to the class it predicts; the label is the top class."""
    voted = outputs.join(checked_members(members), "member")
    sums = [F.sum(F.when(F.col("predicted") == k, F.col("weight")).otherwise(0.0)).alias(f"s{k}")
            for k in range(num_classes)]
    agg = voted.groupBy("post_id").agg(*sums)
    scores = F.array(*[F.col(f"s{k}") for k in range(num_classes)])
    return agg.select("post_id", scores.alias("scores")).withColumn("label", argmax("scores", TIE_DECIMALS))
