"""Ingest jobs: validate raw post feeds, quarantine bad posts, write clean tables, and merge batches.

Validation works on the *current* row of each post (latest ``received_at``). The current rows are
materialised once in the shared folder, and the clean table, the quarantine and the per-rule counts are
all written from that copy, so the raw feed is read and deduplicated once and a lost executor does not
recompute the deduplication for every sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickersift.session import cut_lineage, scratch_path
from tickersift.sources.posts import current_rows, valid_label
from tickersift.sources.store import SnapshotStore
from tickersift.sources.tables import POSTS_SCHEMA, UNLABELLED_SCHEMA, read_table

LABELLED_COLUMNS = ["post_id", "account", "posted_at", "text", "label"]
UNLABELLED_COLUMNS = ["post_id", "account", "posted_at", "text"]


def labelled_reason(text: str = "text", label: str = "label") -> Column:
    """Why a labelled post is rejected: null_text, else bad_label (null or outside 0..2); null when valid."""
    return (F.when(F.col(text).isNull(), F.lit("null_text"))
            .when(~F.coalesce(valid_label(label), F.lit(False)), F.lit("bad_label")))


def unlabelled_reason(text: str = "text") -> Column:
    return F.when(F.col(text).isNull(), F.lit("null_text"))


def rule_counts(staged: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row per validation rule with the number of posts breaking it, from a single aggregation."""
    row = staged.agg(F.count(F.lit(1)).alias("_posts"), *[F.count_if(c).alias(n) for n, c in rules.items()])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("posts"), F.col("_posts").cast("long")
                 .alias("checked")) for n in rules])))


def write_validated(staged: DataFrame, columns: list[str], rules: dict[str, Column], out_dir: str) -> None:
    """Write ``clean`` (reason is null), ``quarantine`` (post_id, reason) and ``rule_counts`` under
    ``out_dir``, each replacing the previous run's table."""
    staged = cut_lineage(staged)
    staged.filter(F.col("reason").isNull()).select(*columns).write.mode("overwrite").parquet(f"{out_dir}/clean")
    (staged.filter(F.col("reason").isNotNull()).select("post_id", "reason")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    rule_counts(staged, rules).write.mode("overwrite").parquet(f"{out_dir}/rule_counts")


def ingest_posts(spark: SparkSession, data_dir: str, table: str, out_dir: str | None = None) -> DataFrame:
    """Validate one raw feed (``market_posts`` or ``unlabelled_posts``) and return the clean table as written."""
    labelled = table == "market_posts"
    out_dir = (out_dir or scratch_path(spark, f"ingest-{table}")).rstrip("/")
    raw = read_table(spark, data_dir, table)
    reason = labelled_reason() if labelled else unlabelled_reason()
    staged = current_rows(raw).withColumn("reason", reason)
    rules = {"null_text": F.col("text").isNull()}
    if labelled:
        rules["bad_label"] = F.col("text").isNotNull() & ~F.coalesce(valid_label(), F.lit(False))
    columns = LABELLED_COLUMNS if labelled else UNLABELLED_COLUMNS
    write_validated(staged, columns, rules, out_dir)
    schema = POSTS_SCHEMA if labelled else UNLABELLED_SCHEMA
    return spark.read.schema(schema).parquet(f"{out_dir}/clean").select(*columns)


def ingest_labelled_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return ingest_posts(spark, data_dir, "market_posts", out_dir)


def ingest_unlabelled_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return ingest_posts(spark, data_dir, "unlabelled_posts", out_dir)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/quarantine")


def read_rule_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/rule_counts")


# ---------------------------------------------------------------------------------------------------
# Keyed merge of post batches


def post_store(spark: SparkSession, path: str) -> SnapshotStore:
    """The stored corpus: one current row per post_id, merged with the latest-delivery rule."""
    return SnapshotStore(spark, path, POSTS_SCHEMA, current_rows, key=("post_id",))


def received_boundaries(raw: DataFrame, batches: int) -> list:
    """``batches - 1`` cut points splitting the feed into batches of similar size by ``received_at``.

    Approximate quantiles of one column: a bounded sketch per task, merged; a few timestamps reach the driver.
    """
    if batches <= 1:
        return []
    probs = [i / batches for i in range(1, batches)]
    micros = raw.select(F.unix_micros("received_at").cast("double").alias("m"))
    cuts = micros.approxQuantile("m", probs, 1e-4)
    return sorted(set(int(c) for c in cuts))


def batch_filters(boundaries: list[int]) -> list[Column]:
    """Half-open ``received_at`` ranges (cut points in UTC microseconds) covering every row, in order.

    The cut points become timestamp literals, so each batch's range is pushed into the Parquet scan.
    """
    m = F.col("received_at")
    edges = [None, *sorted(boundaries), None]
    out = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (m >= F.timestamp_micros(F.lit(lo)))
        if hi is not None:
            cond = cond & (m < F.timestamp_micros(F.lit(hi)))
        out.append(cond)
    return out


def upsert_posts(spark: SparkSession, data_dir: str, boundaries: list[int] | None = None, batches: int = 4,
                 store_path: str | None = None) -> DataFrame:
    """Merge ``market_posts`` into a stored corpus batch by batch, in ``received_at`` order.

    ``boundaries`` are cut points in UTC microseconds; by default ``batches`` batches of similar size.
    Each merge writes the next snapshot of the store; a batch that fails can simply be run again. Without
    ``store_path`` a new store is made in the shared folder. Returns the stored corpus after the last batch.
    """
    raw = read_table(spark, data_dir, "market_posts")
    store = post_store(spark, store_path or scratch_path(spark, "upsert-market-posts"))
    cuts = received_boundaries(raw, batches) if boundaries is None else boundaries
    for cond in batch_filters(cuts):
        store.merge(raw.filter(cond))
    return store.current().select("post_id", "account", "posted_at", "received_at", "text", "label")


# Reference SQL (DuckDB over the input tables): what the ingest and merge jobs return.
CURRENT_POSTS_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id
      ORDER BY received_at DESC, text ASC NULLS FIRST, account, posted_at NULLS FIRST, lang NULLS FIRST{label_tie}) AS rn
    FROM {table}) WHERE rn = 1)
"""

INGEST_LABELLED_SQL = CURRENT_POSTS_SQL.format(table="market_posts", label_tie=", label NULLS FIRST") + """
SELECT post_id, account, posted_at, text, label FROM cur WHERE text IS NOT NULL AND label IN (0, 1, 2)
"""

INGEST_UNLABELLED_SQL = CURRENT_POSTS_SQL.format(table="unlabelled_posts", label_tie="") + """
SELECT post_id, account, posted_at, text FROM cur WHERE text IS NOT NULL
"""

UPSERT_POSTS_SQL = CURRENT_POSTS_SQL.format(table="market_posts", label_tie=", label NULLS FIRST") + """
SELECT post_id, account, posted_at, received_at, text, label FROM cur
"""
