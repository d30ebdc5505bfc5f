"""Split and fold jobs over the labelled corpus (current rows with text and a valid label)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickersift.operators import splits as sp
from tickersift.sources.posts import labelled_corpus

SEED = 42


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_corpus(spark, data_dir).select("post_id", "label")


def holdout_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = SEED) -> DataFrame:
    return sp.holdout_split(_corpus(spark, data_dir), test_size, seed)


def stratified_holdout_split(spark: SparkSession, data_dir: str, test_size: float = 0.2,
                             seed: int = SEED) -> DataFrame:
    return sp.stratified_holdout_split(_corpus(spark, data_dir), test_size, seed)


def kfold_assignment(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    return sp.kfold_assignment(_corpus(spark, data_dir), k, seed)


def stratified_fold_assignment(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    return sp.stratified_fold_assignment(_corpus(spark, data_dir), k, seed)


def split_audit(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    return sp.split_audit(stratified_fold_assignment(spark, data_dir, k, seed))


# Reference SQL (DuckDB): the stratified folds in the same seeded order, and their audit.
_CORPUS_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id
      ORDER BY received_at DESC, text ASC NULLS FIRST, account, posted_at NULLS FIRST, lang NULLS FIRST, label NULLS FIRST) AS rn
    FROM market_posts) WHERE rn = 1),
corpus AS (SELECT post_id, label FROM cur WHERE text IS NOT NULL AND label IN (0, 1, 2)),
folds AS (
  SELECT post_id, label,
    CAST((row_number() OVER (ORDER BY label, md5('42:' || CAST(post_id AS VARCHAR)), post_id) - 1) % 5 + 1 AS INTEGER)
      AS fold
  FROM corpus)
"""

STRATIFIED_FOLD_ASSIGNMENT_SQL = _CORPUS_SQL + "SELECT post_id, label, fold FROM folds"

KFOLD_ASSIGNMENT_SQL = _CORPUS_SQL + """
SELECT post_id,
  CAST((row_number() OVER (ORDER BY md5('42:' || CAST(post_id AS VARCHAR)), post_id) - 1) % 5 + 1 AS INTEGER) AS fold
FROM corpus
"""

SPLIT_AUDIT_SQL = _CORPUS_SQL + """
, cells AS (SELECT fold, label, count(*) AS validation FROM folds GROUP BY ALL),
tot AS (SELECT *, sum(validation) OVER (PARTITION BY label) AS class_n, sum(validation) OVER (PARTITION BY fold) AS fold_n,
          sum(validation) OVER () AS n FROM cells)
SELECT fold, label, CAST(validation AS BIGINT) AS validation, CAST(class_n - validation AS BIGINT) AS training,
  100.0 * validation / fold_n AS validation_pct, 100.0 * (class_n - validation) / (n - fold_n) AS training_pct
FROM tot
"""
