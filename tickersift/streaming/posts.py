"""Structured Streaming jobs over the post feeds and the member scores.

Each job reads a file stream with an explicit schema and handles every micro-batch in ``foreachBatch``.
The batch merges into a :class:`~tickersift.sources.store.SnapshotStore` under the version number of
the batch id. Spark replays an unfinished batch with the same rows after a restart, and the merge for
version *v* always starts from the newest snapshot below *v*, so a replay rewrites the same snapshot:
progress is checkpointed, nothing is lost and nothing is counted twice. Results are read from the newest
committed snapshot once the stream has drained.

Merges touch only the keys of the batch where they can: daily counts change by the difference between a
batch's new winning rows and the rows they replace, and votes are recomputed only for posts that got a
new member score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickersift.operators import votes as vt
from tickersift.plans.ingest import LABELLED_COLUMNS, labelled_reason
from tickersift.session import scratch_path
from tickersift.sources.posts import current_rows, valid_label
from tickersift.sources.store import SnapshotStore
from tickersift.sources.tables import MEMBER_OUTPUTS_SCHEMA, POSTS_SCHEMA, read_table, table_path

MICROS_PER_DAY = 86_400_000_000

DAILY_COUNTS_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("posts", T.LongType()),
])

LABELS_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("members", T.IntegerType()),
])


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file, since the file stream source lists directories or globs."""
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/[{name[0]}]{name[1:]}"


def table_stream(spark: SparkSession, data_dir: str, table: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over one input table; ``data_dir/table.parquet`` may be a file or a folder of files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(single_file_glob(table_path(data_dir, table)))


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, batch by batch, with progress checkpointed at ``checkpoint``."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def utc_day(ts: str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


# ---------------------------------------------------------------------------------------------------
# Ingest: keyed upsert of the winning row per post


class PostIngest:
    """Streaming ingest of labelled posts into a store of winning rows, with clean and quarantine views."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = SnapshotStore(spark, f"{self.root}/posts", POSTS_SCHEMA, current_rows)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        v = int(batch_id)
        self.store.merge(batch, v)
        # Quarantine sink: the batch's posts whose winning row is invalid, written under the batch id so a
        # replay overwrites the same records.
        ids = batch.select("post_id").distinct()
        winners = self.store.read(v).join(ids, "post_id", "left_semi")
        (winners.select("post_id", labelled_reason().alias("reason")).filter(F.col("reason").isNotNull())
         .write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={v}"))

    def run(self, stream: DataFrame) -> None:
        run_to_end(stream, self.handle, f"{self.root}/checkpoint")

    def quarantine_records(self) -> DataFrame:
        """Every batch's quarantine records (post_id, reason, batch)."""
        return self.spark.read.parquet(f"{self.root}/quarantine")

    def clean(self) -> DataFrame:
        return self.store.current().filter(labelled_reason().isNull()).select(*LABELLED_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Posts whose current winning row is invalid, with the reason (a later valid delivery clears it)."""
        return self.store.current().select("post_id", labelled_reason().alias("reason")).filter(
            F.col("reason").isNotNull())


def stream_ingest_posts(spark: SparkSession, data_dir: str, root: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Stream ``market_posts`` into a clean table of valid winning rows; returns that table."""
    job = PostIngest(spark, root or scratch_path(spark, "stream-ingest"))
    job.run(table_stream(spark, data_dir, "market_posts", POSTS_SCHEMA, max_files))
    return job.clean()


# ---------------------------------------------------------------------------------------------------
# Daily counts per class, updated by differences


def counted(rows: DataFrame) -> DataFrame:
    """The winning rows that count: text present, label 0..2, posted_at present; with their UTC day."""
    ok = F.col("text").isNotNull() & F.coalesce(valid_label(), F.lit(False)) & F.col("posted_at").isNotNull()
    return rows.filter(ok).select(utc_day("posted_at").alias("day"), "label")


def sum_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day", "label").agg(F.sum("posts").cast("long").alias("posts"))


class DailyClassCounts:
    """Posts per (UTC day, class), each post counted once with its winning row."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.posts = SnapshotStore(spark, f"{self.root}/posts", POSTS_SCHEMA, current_rows)
        self.counts = SnapshotStore(spark, f"{self.root}/counts", DAILY_COUNTS_SCHEMA, sum_counts,
                                    key=("day", "label"))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        v = int(batch_id)
        ids = batch.select("post_id").distinct()
        before = self.posts.read(self.posts.base_version(before=v)).join(ids, "post_id", "left_semi")
        self.posts.merge(batch, v)
        after = self.posts.read(v).join(ids, "post_id", "left_semi")
        delta = (counted(after).select("day", "label", F.lit(1).cast("long").alias("posts"))
                 .unionByName(counted(before).select("day", "label", F.lit(-1).cast("long").alias("posts"))))
        self.counts.merge(sum_counts(delta), v)

    def run(self, stream: DataFrame) -> None:
        run_to_end(stream, self.handle, f"{self.root}/checkpoint")

    def result(self) -> DataFrame:
        return self.counts.current().filter(F.col("posts") > 0)


def stream_daily_class_counts(spark: SparkSession, data_dir: str, root: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    job = DailyClassCounts(spark, root or scratch_path(spark, "stream-daily-counts"))
    job.run(table_stream(spark, data_dir, "market_posts", POSTS_SCHEMA, max_files))
    return job.result()


# ---------------------------------------------------------------------------------------------------
# Soft vote kept current as member scores arrive


def one_row_per_member(rows: DataFrame) -> DataFrame:
    """One score row per (post_id, member); repeated rows are copies, and the smallest wins otherwise."""
    cols = ["fold", "logits", "predicted"]
    best = F.min(F.struct(*[F.col(c) for c in cols]))
    return rows.groupBy("post_id", "member").agg(best.alias("_b")).select(
        "post_id", "member", *[F.col(f"_b.{c}").alias(c) for c in cols])


class StreamingSoftVote:
    """Refit-member scores (null fold) stored per (post, member); labels upserted for touched posts."""

    def __init__(self, spark: SparkSession, root: str, members: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.members = members
        self.scores = SnapshotStore(spark, f"{self.root}/scores", MEMBER_OUTPUTS_SCHEMA, one_row_per_member,
                                    key=("post_id", "member"))
        self.labels = SnapshotStore(spark, f"{self.root}/labels", LABELS_SCHEMA, lambda df: df)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        v = int(batch_id)
        batch = batch.filter(F.col("fold").isNull())
        self.scores.merge(batch, v)
        ids = batch.select("post_id").distinct()
        touched = self.scores.read(v).join(ids, "post_id", "left_semi")
        votes = vt.soft_vote(touched, self.members, keep_fold=False, with_members=True)
        self.labels.replace(votes.select("post_id", "label", F.col("members").cast("int")), v)

    def run(self, stream: DataFrame) -> None:
        run_to_end(stream, self.handle, f"{self.root}/checkpoint")

    def result(self) -> DataFrame:
        return self.labels.current()


def stream_soft_vote(spark: SparkSession, data_dir: str, root: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    members = read_table(spark, data_dir, "ensemble_members")
    job = StreamingSoftVote(spark, root or scratch_path(spark, "stream-soft-vote"), members)
    job.run(table_stream(spark, data_dir, "member_outputs", MEMBER_OUTPUTS_SCHEMA, max_files))
    return job.result()


# Reference SQL (DuckDB over the input tables): the final results the streams converge to.
STREAM_INGEST_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id
      ORDER BY received_at DESC, text ASC NULLS FIRST, account, posted_at NULLS FIRST, lang NULLS FIRST, label NULLS FIRST) AS rn
    FROM market_posts) WHERE rn = 1)
SELECT post_id, account, posted_at, text, label FROM cur WHERE text IS NOT NULL AND label IN (0, 1, 2)
"""

DAILY_CLASS_COUNTS_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id
      ORDER BY received_at DESC, text ASC NULLS FIRST, account, posted_at NULLS FIRST, lang NULLS FIRST, label NULLS FIRST) AS rn
    FROM market_posts) WHERE rn = 1)
SELECT CAST(timezone('UTC', posted_at) AS DATE) AS day, label, count(*) AS posts
FROM cur WHERE text IS NOT NULL AND label IN (0, 1, 2) AND posted_at IS NOT NULL
GROUP BY ALL
"""

STREAM_SOFT_VOTE_SQL = """
WITH mo AS (SELECT DISTINCT post_id, member, logits, predicted FROM member_outputs WHERE fold IS NULL),
voted AS (
  SELECT mo.post_id, em.weight,
    CASE WHEN mo.logits IS NULL THEN [CASE WHEN mo.predicted = k THEN 1.0 ELSE 0.0 END FOR k IN range(3)]
         ELSE list_transform(mo.logits, lambda v: exp(v::DOUBLE - list_max(mo.logits)::DOUBLE)
                               / list_sum(list_transform(mo.logits, lambda u: exp(u::DOUBLE - list_max(mo.logits)::DOUBLE))))
    END AS p
  FROM mo JOIN ensemble_members em USING (member)),
soft AS (
  SELECT post_id, count(*) AS members,
    [sum(weight * p[1]) / sum(weight), sum(weight * p[2]) / sum(weight), sum(weight * p[3]) / sum(weight)] AS pr
  FROM voted GROUP BY post_id)
SELECT post_id,
  CAST(list_position(list_transform(pr, lambda x: round(x, 9)), list_max(list_transform(pr, lambda x: round(x, 9)))) - 1
       AS INTEGER) AS label,
  CAST(members AS INTEGER) AS members
FROM soft
"""
