"""Ingest, keyed merge and streaming jobs: reference SQL, batching independence, replays and restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from tickersift.plans import ingest
from tickersift.sources.tables import POSTS_SCHEMA, read_table
from tickersift.streaming import posts as streams


def _fresh(name):
    return tempfile.mkdtemp(prefix=f"{name}-")


def test_ingest_labelled_matches_sql(spark, small_dir):
    out = _fresh("ingest")
    clean = ingest.ingest_labelled_posts(spark, small_dir, out)
    assert_matches_sql(clean, ingest.INGEST_LABELLED_SQL, small_dir)
    quarantine = ingest.read_quarantine(spark, out)
    raw_ids = read_table(spark, small_dir, "market_posts").select("post_id").distinct()
    both = clean.select("post_id").unionByName(quarantine.select("post_id"))
    assert both.count() == raw_ids.count() == both.distinct().count()
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"null_text", "bad_label"}
    rules = {r.rule: r.posts for r in ingest.read_rule_counts(spark, out).collect()}
    assert rules["null_text"] + rules["bad_label"] == quarantine.count()
    # Running again replaces the tables with the same rows.
    assert_matches_sql(ingest.ingest_labelled_posts(spark, small_dir, out), ingest.INGEST_LABELLED_SQL, small_dir)


def test_ingest_on_odd_rows(spark, odd_dir):
    assert_matches_sql(ingest.ingest_labelled_posts(spark, odd_dir, _fresh("odd")), ingest.INGEST_LABELLED_SQL,
                       odd_dir)
    assert_matches_sql(ingest.ingest_unlabelled_posts(spark, odd_dir, _fresh("odd")),
                       ingest.INGEST_UNLABELLED_SQL, odd_dir)


def test_upsert_does_not_depend_on_batches(spark, small_dir):
    one = ingest.upsert_posts(spark, small_dir, boundaries=[], store_path=_fresh("store"))
    assert_matches_sql(one, ingest.UPSERT_POSTS_SQL, small_dir)
    many = ingest.upsert_posts(spark, small_dir, batches=6, store_path=_fresh("store"))
    assert_matches_sql(many, ingest.UPSERT_POSTS_SQL, small_dir)


def test_upsert_replay_and_failed_batch(spark, small_dir):
    raw = read_table(spark, small_dir, "market_posts")
    store = ingest.post_store(spark, _fresh("store"))
    cuts = ingest.received_boundaries(raw, 3)
    conds = ingest.batch_filters(cuts)
    store.merge(raw.filter(conds[0]))
    v = store.merge(raw.filter(conds[1]))
    # Replaying batch 1 under the same version, and again as a new version, changes nothing.
    store.merge(raw.filter(conds[1]), v)
    store.merge(raw.filter(conds[1]))
    # A batch whose write never committed leaves no version behind; running it again finishes the job.
    os.makedirs(os.path.join(store.path, "v9999999999"))
    assert 9999999999 not in store.versions()
    store.merge(raw.filter(conds[2]))
    stored = store.current().select("post_id", "account", "posted_at", "received_at", "text", "label")
    assert_matches_sql(stored, ingest.UPSERT_POSTS_SQL, small_dir)


def _chunked_feed(spark, data_dir, table, schema, chunks):
    """A folder of ``chunks`` Parquet files holding the table's rows in a scrambled order."""
    folder = _fresh(f"feed-{table}")
    rows = spark.read.schema(schema).parquet(os.path.join(data_dir, f"{table}.parquet"))
    (rows.withColumn("_c", F.pmod(F.xxhash64(*rows.columns), F.lit(chunks))).repartition(chunks, "_c")
     .drop("_c").write.mode("overwrite").parquet(folder))
    return folder


def _stream_from(spark, folder, schema, files):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(folder)


def test_stream_ingest_restart_matches_batch(spark, small_dir):
    feed = _chunked_feed(spark, small_dir, "market_posts", POSTS_SCHEMA, 5)
    files = sorted(f for f in os.listdir(feed) if f.endswith(".parquet"))
    staged = _fresh("staged")
    root = _fresh("stream")
    job = streams.PostIngest(spark, root)
    # First run sees two files; the second run, after a restart, sees the rest plus a replayed file copy.
    for f in files[:2]:
        os.link(os.path.join(feed, f), os.path.join(staged, f))
    job.run(_stream_from(spark, staged, POSTS_SCHEMA, 1))
    first_versions = job.store.versions()
    for f in files[2:]:
        os.link(os.path.join(feed, f), os.path.join(staged, f))
    os.link(os.path.join(feed, files[0]), os.path.join(staged, "again-" + files[0]))
    restarted = streams.PostIngest(spark, root)
    restarted.run(_stream_from(spark, staged, POSTS_SCHEMA, 2))
    assert len(restarted.store.versions()) > len(first_versions)
    assert_matches_sql(restarted.clean(), streams.STREAM_INGEST_SQL, small_dir)
    assert restarted.quarantine().filter("reason not in ('null_text', 'bad_label')").count() == 0
    recorded = {r.post_id for r in restarted.quarantine_records().select("post_id").collect()}
    assert {r.post_id for r in restarted.quarantine().collect()} <= recorded


def test_stream_daily_counts_replay_matches_batch(spark, small_dir):
    feed = _chunked_feed(spark, small_dir, "market_posts", POSTS_SCHEMA, 4)
    job = streams.DailyClassCounts(spark, _fresh("counts"))
    job.run(_stream_from(spark, feed, POSTS_SCHEMA, 1))
    assert_matches_sql(job.result(), streams.DAILY_CLASS_COUNTS_SQL, small_dir)
    # Replaying the last batch under its own id must not count anything twice.
    last = job.posts.versions()[-1]
    job.handle(spark.read.schema(POSTS_SCHEMA).parquet(feed), last)
    assert_matches_sql(job.result(), streams.DAILY_CLASS_COUNTS_SQL, small_dir)


def test_stream_soft_vote_matches_sql(spark, small_dir):
    from tickersift.sources.tables import MEMBER_OUTPUTS_SCHEMA
    feed = _chunked_feed(spark, small_dir, "member_outputs", MEMBER_OUTPUTS_SCHEMA, 3)
    members = read_table(spark, small_dir, "ensemble_members")
    job = streams.StreamingSoftVote(spark, _fresh("vote"), members)
    job.run(_stream_from(spark, feed, MEMBER_OUTPUTS_SCHEMA, 1))
    assert_matches_sql(job.result(), streams.STREAM_SOFT_VOTE_SQL, small_dir)


def test_registered_stream_jobs_read_the_tables(spark, tiny_dir):
    assert_matches_sql(streams.stream_daily_class_counts(spark, tiny_dir), streams.DAILY_CLASS_COUNTS_SQL, tiny_dir)
    assert_matches_sql(streams.stream_soft_vote(spark, tiny_dir), streams.STREAM_SOFT_VOTE_SQL, tiny_dir)
