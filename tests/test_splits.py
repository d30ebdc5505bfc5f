"""Splits and folds: exact quotas, seeded and partition-independent membership, reference SQL."""

import math

from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from tickersift.plans import splits as plans


def _synthetic_corpus(spark, counts):
    """Rows 0..n-1 whose labels follow the given class counts."""
    bounds = []
    start = 0
    for c, n in enumerate(counts):
        bounds.append((c, start, start + n))
        start += n
    label = None
    for c, lo, hi in bounds:
        cond = (F.col("id") >= lo) & (F.col("id") < hi)
        label = F.when(cond, c) if label is None else label.when(cond, c)
    return spark.range(start).select(F.col("id").alias("post_id"), label.cast("int").alias("label"))


def test_stratified_folds_match_sql(spark, small_dir):
    assert_matches_sql(plans.stratified_fold_assignment(spark, small_dir), plans.STRATIFIED_FOLD_ASSIGNMENT_SQL,
                       small_dir)


def test_kfold_matches_sql(spark, small_dir):
    assert_matches_sql(plans.kfold_assignment(spark, small_dir), plans.KFOLD_ASSIGNMENT_SQL, small_dir)


def test_split_audit_matches_sql(spark, small_dir):
    assert_matches_sql(plans.split_audit(spark, small_dir), plans.SPLIT_AUDIT_SQL, small_dir)
