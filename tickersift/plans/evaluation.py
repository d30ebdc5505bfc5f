"""Evaluation jobs over the recorded member scores: probabilities, votes, confusion counts, reports,
fold summaries, losses, class weights, and the predictions and metrics files.

Recorded scores hold one row per (post, member) plus exact copies; the copies are dropped by key. Out-of-fold
rows (fold set) are joined to the actual label of the current labelled post, which is a shuffle join
on ``post_id`` between two tables that grow with the corpus. Everything after the confusion counts is
arithmetic on a few rows per member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickersift.operators import metrics as mt
from tickersift.operators import votes as vt
from tickersift.operators.vote_search import candidate_weights, weighted_vote_cells
from tickersift.plans.profiles import class_share
from tickersift.session import scratch_path
from tickersift.sources.posts import current_posts, labelled_corpus, valid_label
from tickersift.sources.tables import read_table


def member_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (post_id, member) of the recorded scores; repeated rows are copies."""
    return read_table(spark, data_dir, "member_outputs").dropDuplicates(["post_id", "member"])


def out_of_fold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_rows(spark, data_dir).filter(F.col("fold").isNotNull())


def refit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_rows(spark, data_dir).filter(F.col("fold").isNull())


def actual_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """post_id and label of each current labelled post whose label is a valid class."""
    return current_posts(spark, data_dir).filter(valid_label()).select("post_id", F.col("label").alias("actual"))


def rows_with_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold member rows with the post's actual label."""
    return out_of_fold_rows(spark, data_dir).join(actual_labels(spark, data_dir), "post_id")


def member_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return vt.member_probabilities(member_rows(spark, data_dir))


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    members = read_table(spark, data_dir, "ensemble_members")
    return vt.soft_vote(out_of_fold_rows(spark, data_dir), members)


def hard_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    members = read_table(spark, data_dir, "ensemble_members")
    return vt.hard_vote(out_of_fold_rows(spark, data_dir), members)


def _member_cells(spark: SparkSession, data_dir: str, keys=("member",)) -> DataFrame:
    return mt.confusion_cells(rows_with_actual(spark, data_dir), keys)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cells of every member, also of one whose posts have no valid label."""
    members = out_of_fold_rows(spark, data_dir).select("member").distinct()
    return mt.confusion_cells(rows_with_actual(spark, data_dir), ["member"], groups=members)


def normalised_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.normalised_cells(confusion_matrix(spark, data_dir), ["member"])


def _member_report(spark: SparkSession, data_dir: str, keys=("member",)) -> DataFrame:
    return mt.class_report(_member_cells(spark, data_dir, keys), keys)


REPORT_COLUMNS = ["class", "precision", "recall", "f1", "support", "accuracy"]


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _member_report(spark, data_dir).select("member", *REPORT_COLUMNS)


def averaged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.averaged_scores(_member_report(spark, data_dir), ["member"])


def balanced_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.balanced_accuracy(_member_report(spark, data_dir), ["member"])


def matthews_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.matthews(_member_report(spark, data_dir), ["member"])


def fold_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = ["member", "fold"]
    scores = mt.group_scores(_member_report(spark, data_dir, keys), keys)
    return mt.summarise_over(scores, ["member"], "fold")


def focal_loss(spark: SparkSession, data_dir: str, gamma: float = 2.0) -> DataFrame:
    rows = rows_with_actual(spark, data_dir).filter(F.col("logits").isNotNull())
    return mt.focal_loss(rows, ["member"], gamma, label="actual")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = labelled_corpus(spark, data_dir).groupBy("label").agg(F.count(F.lit(1)).alias("posts"))
    return mt.balanced_weights(counts)


def tune_vote_weights(spark: SparkSession, data_dir: str, drawn: int = 1000, seed: int = 42) -> DataFrame:
    """Equal weights and ``drawn`` random ones, ranked by the macro F1 of the out-of-fold votes that they give."""
    members = [r["member"] for r in vt.checked_members(read_table(spark, data_dir, "ensemble_members")).select("member").distinct().collect()]
    members.sort()
    weights = candidate_weights(len(members), drawn, seed)
    cells = mt.all_cells(weighted_vote_cells(rows_with_actual(spark, data_dir), members, weights), ["candidate"])
    scores = mt.averaged_scores(mt.class_report(cells, ["candidate"]), ["candidate"]).select("candidate", "macro_f1")
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(weights)], "candidate int, weights array<double>")
    # One row for each candidate, so a single window is small.
    rank = F.row_number().over(Window.orderBy(F.desc("macro_f1"), "candidate"))
    return table.join(scores, "candidate").select("candidate", "weights", "macro_f1", rank.cast("int").alias("rank"))


def ensemble_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-vote label of every distinct unlabelled post (null when no member scored it)."""
    members = read_table(spark, data_dir, "ensemble_members")
    votes = vt.soft_vote(refit_rows(spark, data_dir), members, keep_fold=False)
    ids = read_table(spark, data_dir, "unlabelled_posts").select(F.col("post_id").alias("id")).distinct()
    return ids.join(votes.select(F.col("post_id").alias("id"), "label"), "id", "left")


PREDICTIONS_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("label", T.IntegerType())])


def write_predictions(predictions: DataFrame, path: str) -> None:
    """CSV with header ``id,label``, replacing the previous run's files at ``path``."""
    predictions.select("id", "label").write.mode("overwrite").option("header", True).csv(path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PREDICTIONS_SCHEMA).option("header", True).csv(path)


def export_ensemble_predictions(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the ensemble's labels of the unlabelled posts as CSV and return the file's rows."""
    path = out_path or scratch_path(spark, "ensemble-predictions")
    write_predictions(ensemble_labels(spark, data_dir), path)
    return read_predictions(spark, path)


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = ensemble_labels(spark, data_dir).filter(F.col("label").isNotNull())
    return class_share(labels, read_table(spark, data_dir, "class_names")).select(
        "label", "name", "posts", "pct")


def pooled_out_of_fold_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    votes = soft_vote(spark, data_dir).select("post_id", F.col("label").alias("predicted"))
    return mt.confusion_cells(votes.join(actual_labels(spark, data_dir), "post_id"))


FOLD_METRICS_SCHEMA = T.StructType([
    T.StructField("class", T.IntegerType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
    T.StructField("support", T.LongType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("member", T.StringType()),
    T.StructField("fold", T.IntegerType()),
])


def fold_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = ["member", "fold"]
    return _member_report(spark, data_dir, keys).select(*keys, *REPORT_COLUMNS)


def write_metric_records(reports: DataFrame, path: str) -> None:
    """JSON records partitioned by member and fold; a rerun replaces only the partitions it writes."""
    (reports.select(*REPORT_COLUMNS, "member", "fold").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("member", "fold").json(path))


def read_metric_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FOLD_METRICS_SCHEMA).json(path)


def write_fold_metrics(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write per-class reports of every member and fold, and return the records read back."""
    path = out_path or scratch_path(spark, "fold-metrics")
    write_metric_records(fold_reports(spark, data_dir), path)
    return read_metric_records(spark, path).select("member", "fold", *REPORT_COLUMNS)


# Reference SQL (DuckDB, over the input tables registered as views) stating what several jobs above
# return. Tests compare each job with its statement.

_MEMBER_ROWS_SQL = """
WITH cur AS (
  SELECT post_id, label FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id
      ORDER BY received_at DESC, text ASC NULLS FIRST, account, posted_at NULLS FIRST, lang NULLS FIRST, label NULLS FIRST) AS rn
    FROM market_posts) WHERE rn = 1),
mo AS (SELECT DISTINCT post_id, member, fold, logits, predicted FROM member_outputs),
with_actual AS (
  SELECT mo.*, cur.label AS actual FROM mo JOIN cur USING (post_id)
  WHERE mo.fold IS NOT NULL AND cur.label IN (0, 1, 2)),
grid AS (
  SELECT m.member, a.actual, p.predicted
  FROM (SELECT DISTINCT member FROM with_actual) m, range(3) a(actual), range(3) p(predicted)),
cells AS (
  SELECT g.member, g.actual, g.predicted, count(j.post_id) AS posts
  FROM grid g LEFT JOIN with_actual j
    ON j.member = g.member AND j.actual = g.actual AND j.predicted = g.predicted
  GROUP BY ALL),
per_class AS (
  SELECT c.member, c.actual AS class,
    c.posts AS tp,
    (SELECT sum(posts) FROM cells x WHERE x.member = c.member AND x.actual = c.actual) AS support,
    (SELECT sum(posts) FROM cells x WHERE x.member = c.member AND x.predicted = c.actual) AS pred_total,
    (SELECT sum(posts) FROM cells x WHERE x.member = c.member) AS total,
    (SELECT sum(posts) FROM cells x WHERE x.member = c.member AND x.actual = x.predicted) AS correct
  FROM cells c WHERE c.actual = c.predicted),
report AS (
  SELECT member, class, support, pred_total, tp,
    CASE WHEN pred_total = 0 THEN 0.0 ELSE tp / pred_total END AS precision,
    CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
    CASE WHEN total = 0 THEN 0.0 ELSE correct / total END AS accuracy
  FROM per_class),
report_f1 AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM report)
"""

CONFUSION_MATRIX_SQL = _MEMBER_ROWS_SQL + """
SELECT member, actual, predicted, CAST(posts AS BIGINT) AS posts FROM cells
"""

CLASS_REPORT_SQL = _MEMBER_ROWS_SQL + """
SELECT member, class, precision, recall, f1, CAST(support AS BIGINT) AS support, accuracy FROM report_f1
"""

AVERAGED_SCORES_SQL = _MEMBER_ROWS_SQL + """
SELECT member, avg(precision) AS macro_precision, avg(recall) AS macro_recall, avg(f1) AS macro_f1,
  CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(precision * support) / sum(support) END AS weighted_precision,
  CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(recall * support) / sum(support) END AS weighted_recall,
  CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(f1 * support) / sum(support) END AS weighted_f1
FROM report_f1 GROUP BY member
"""

BALANCED_ACCURACY_SQL = _MEMBER_ROWS_SQL + """
SELECT member, avg(recall) FILTER (WHERE support > 0) AS balanced_accuracy FROM report_f1 GROUP BY member
"""

MATTHEWS_CORRELATION_SQL = _MEMBER_ROWS_SQL + """
SELECT member,
  CASE WHEN (s * s - pp) * (s * s - tt) <= 0 THEN 0.0 ELSE (c * s - pt) / sqrt((s * s - pp) * (s * s - tt)) END AS mcc
FROM (SELECT member, sum(tp)::DOUBLE AS c, sum(support)::DOUBLE AS s,
        sum(pred_total::DOUBLE * support) AS pt, sum(pred_total::DOUBLE * pred_total) AS pp,
        sum(support::DOUBLE * support) AS tt
      FROM report_f1 GROUP BY member)
"""

FOCAL_LOSS_SQL = _MEMBER_ROWS_SQL + """
, rows AS (SELECT member, actual, list_transform(logits, lambda x: x::DOUBLE) AS x FROM with_actual WHERE logits IS NOT NULL),
counts AS (SELECT member, actual, count(*) AS n FROM rows GROUP BY ALL),
alphas AS (SELECT member, actual,
  sum(n) OVER (PARTITION BY member) / (count(*) OVER (PARTITION BY member) * n) AS alpha FROM counts),
ce AS (SELECT r.member, a.alpha,
  -a.alpha * (r.x[r.actual + 1] - list_max(r.x)
              - ln(list_sum(list_transform(r.x, lambda v: exp(v - list_max(r.x)))))) AS ce
  FROM rows r JOIN alphas a USING (member, actual))
SELECT member, avg(pow(1 - exp(-ce), 2) * ce) AS focal, sum(ce) / sum(alpha) AS weighted_ce FROM ce GROUP BY member
"""

_VOTE_SQL = """
WITH mo AS (SELECT DISTINCT post_id, member, fold, logits, predicted FROM member_outputs),
voted AS (
  SELECT mo.post_id, mo.fold, mo.predicted, em.weight,
    CASE WHEN mo.logits IS NULL THEN [CASE WHEN mo.predicted = k THEN 1.0 ELSE 0.0 END FOR k IN range(3)]
         ELSE list_transform(mo.logits, lambda v: exp(v::DOUBLE - list_max(mo.logits)::DOUBLE)
                               / list_sum(list_transform(mo.logits, lambda u: exp(u::DOUBLE - list_max(mo.logits)::DOUBLE))))
    END AS p
  FROM mo JOIN ensemble_members em USING (member)),
soft AS (
  SELECT post_id, min(fold) AS fold,
    [sum(weight * p[1]) / sum(weight), sum(weight * p[2]) / sum(weight), sum(weight * p[3]) / sum(weight)] AS probabilities
  FROM voted WHERE {where} GROUP BY post_id)
"""

SOFT_VOTE_SQL = _VOTE_SQL.format(where="fold IS NOT NULL") + """
SELECT post_id, fold, probabilities,
  CAST(list_position(list_transform(probabilities, lambda x: round(x, 9)),
                     list_max(list_transform(probabilities, lambda x: round(x, 9)))) - 1 AS INTEGER) AS label
FROM soft
"""

HARD_VOTE_SQL = """
WITH mo AS (SELECT DISTINCT post_id, member, fold, logits, predicted FROM member_outputs WHERE fold IS NOT NULL),
sc AS (
  SELECT post_id, [sum(CASE WHEN predicted = 0 THEN weight ELSE 0.0 END), sum(CASE WHEN predicted = 1 THEN weight ELSE 0.0 END),
                   sum(CASE WHEN predicted = 2 THEN weight ELSE 0.0 END)] AS scores
  FROM mo JOIN ensemble_members USING (member) GROUP BY post_id)
SELECT post_id, scores,
  CAST(list_position(list_transform(scores, lambda x: round(x, 9)),
                     list_max(list_transform(scores, lambda x: round(x, 9)))) - 1 AS INTEGER) AS label
FROM sc
"""

PREDICTION_DISTRIBUTION_SQL = _VOTE_SQL.format(where="fold IS NULL") + """
, labels AS (
  SELECT post_id, list_position(list_transform(probabilities, lambda x: round(x, 9)),
                                list_max(list_transform(probabilities, lambda x: round(x, 9)))) - 1 AS label
  FROM soft WHERE post_id IN (SELECT post_id FROM unlabelled_posts)),
counts AS (SELECT cn.code AS label, cn.name, count(l.post_id) AS posts
           FROM class_names cn LEFT JOIN labels l ON l.label = cn.code GROUP BY ALL)
SELECT label, name, CAST(posts AS BIGINT) AS posts,
  CASE WHEN sum(posts) OVER () = 0 THEN 0.0 ELSE 100.0 * posts / sum(posts) OVER () END AS pct
FROM counts
"""

CLASS_WEIGHTS_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id
      ORDER BY received_at DESC, text ASC NULLS FIRST, account, posted_at NULLS FIRST, lang NULLS FIRST, label NULLS FIRST) AS rn
    FROM market_posts) WHERE rn = 1),
counts AS (SELECT label, count(*) AS posts FROM cur WHERE text IS NOT NULL AND label IN (0, 1, 2) GROUP BY label),
w AS (SELECT label, posts, sum(posts) OVER () AS n_all, count(*) OVER () AS k,
        sum(posts) OVER () / (count(*) OVER () * posts) AS plain FROM counts)
SELECT label, CAST(posts AS BIGINT) AS posts, plain,
  CASE WHEN plain > max(plain) OVER () / 2 THEN plain * 1.2 ELSE plain END AS boosted_half,
  CASE WHEN posts < n_all / k THEN plain * 1.2 ELSE plain END AS boosted_minority
FROM w
"""
