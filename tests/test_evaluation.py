"""Votes, confusion counts and class reports against reference SQL, plus worked examples."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from tickersift.operators import metrics as mt
from tickersift.operators import votes as vt
from tickersift.plans import evaluation as ev

SQL_CASES = [
    (ev.confusion_matrix, ev.CONFUSION_MATRIX_SQL),
    (ev.class_report, ev.CLASS_REPORT_SQL),
    (ev.averaged_scores, ev.AVERAGED_SCORES_SQL),
    (ev.balanced_accuracy, ev.BALANCED_ACCURACY_SQL),
    (ev.matthews_correlation, ev.MATTHEWS_CORRELATION_SQL),
    (ev.focal_loss, ev.FOCAL_LOSS_SQL),
    (ev.soft_vote, ev.SOFT_VOTE_SQL),
    (ev.hard_vote, ev.HARD_VOTE_SQL),
    (ev.prediction_distribution, ev.PREDICTION_DISTRIBUTION_SQL),
    (ev.class_weights, ev.CLASS_WEIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_job_matches_reference_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", SQL_CASES[:4], ids=[j.__name__ for j, _ in SQL_CASES[:4]])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def _cells_from_matrix(spark, matrix):
    rows = [("m", a, p) for a in range(3) for p in range(3) for _ in range(matrix[a][p])]
    return mt.confusion_cells(spark.createDataFrame(rows, "member string, actual int, predicted int"), ["member"])


def test_worked_example_scores(spark):
    cells = _cells_from_matrix(spark, [[122, 46, 120], [29, 193, 163], [47, 60, 1128]])
    report = mt.class_report(cells, ["member"])
    acc = report.select("accuracy").first()[0]
    assert math.isclose(acc, 0.7562893081761006, rel_tol=1e-12)
    avg = mt.averaged_scores(report, ["member"]).first()
    assert math.isclose(avg.macro_f1, 0.6396642694331361, rel_tol=1e-12)
    assert math.isclose(avg.weighted_f1, 0.7415247358521424, rel_tol=1e-12)
    bal = mt.balanced_accuracy(report, ["member"]).first().balanced_accuracy
    assert math.isclose(bal, 0.6127567120988173, rel_tol=1e-12)
    mcc = mt.matthews(report, ["member"]).first().mcc
    assert math.isclose(mcc, 0.49534656206244265, rel_tol=1e-12)


def test_zero_cells_and_empty_rows(spark):
    cells = _cells_from_matrix(spark, [[0, 0, 0], [0, 5, 0], [0, 1, 0]])
    assert cells.count() == 9
    norm = {(r.actual, r.predicted): r.share for r in mt.normalised_cells(cells, ["member"]).collect()}
    assert norm[(0, 0)] == 0.0 and norm[(1, 1)] == 1.0
    report = {r["class"]: r for r in mt.class_report(cells, ["member"]).collect()}
    assert report[0].precision == 0.0 and report[0].recall == 0.0 and report[0].f1 == 0.0
    assert mt.balanced_accuracy(mt.class_report(cells, ["member"]), ["member"]).first()[1] == 0.5


def test_fold_summary_example(spark):
    values = [0.6049046867398978, 0.5761228184763273, 0.5917740955281502, 0.5625387933882998, 0.5826995452328777]
    scores = spark.createDataFrame([("m", i + 1, "mcc", v) for i, v in enumerate(values)],
                                   "member string, fold int, metric string, value double")
    row = mt.summarise_over(scores, ["member"]).first()
    assert math.isclose(row["mean"], 0.5836079878731106, rel_tol=1e-12)
    assert math.isclose(row["std"], 0.014289847319157953, rel_tol=1e-9)
    assert row["folds"] == 5


def test_focal_loss_example(spark):
    # p_y = 0.5 with two classes of equal logits; alpha_y = 2 from counts 1 (class 0) and 3 (class 1)... built below
    rows = spark.createDataFrame(
        [("m", 0, [0.0, 0.0, -1e9])] + [("m", 1, [0.0, 50.0, 0.0])] * 3,
        "member string, label int, logits array<float>")
    out = mt.focal_loss(rows, ["member"], 2.0).first()
    ce = 2 * math.log(2)
    focal_first = (1 - math.exp(-ce)) ** 2 * ce
    assert math.isclose(focal_first, 0.7798, abs_tol=1e-4)
    assert math.isclose(out.focal, focal_first / 4, rel_tol=1e-6)


def test_hard_vote_example(spark):
    members = spark.createDataFrame([("A", 0.6), ("B", 0.4)], "member string, weight double")
    outs = spark.createDataFrame([(1, "A", 1, None, 0), (1, "B", 1, None, 1)],
                                 "post_id long, member string, fold int, logits array<float>, predicted int")
    assert vt.hard_vote(outs, members).first().label == 0


def test_soft_vote_ties_go_to_lowest_class(spark):
    members = spark.createDataFrame([("A", 0.5), ("B", 0.5)], "member string, weight double")
    outs = spark.createDataFrame([(1, "A", 1, None, 2), (1, "B", 1, None, 1)],
                                 "post_id long, member string, fold int, logits array<float>, predicted int")
    row = vt.soft_vote(outs, members).first()
    assert row.label == 1 and row.probabilities == [0.0, 0.5, 0.5]


def test_probabilities_sum_to_one(spark, small_dir):
    probs = ev.member_probabilities(spark, small_dir).filter(F.col("probabilities").isNotNull())
    bad = probs.filter(F.abs(F.aggregate("probabilities", F.lit(0.0), lambda a, x: a + x) - 1) > 1e-9).count()
    assert bad == 0
    mismatch = probs.filter(vt.argmax("probabilities") != F.col("argmax")).count()
    assert mismatch == 0


def test_class_weight_modes(spark):
    counts = spark.createDataFrame([(0, 10), (1, 25), (2, 65)], "label int, posts long")
    w = {r.label: r for r in mt.balanced_weights(counts).collect()}
    assert [round(w[k].plain, 4) for k in range(3)] == [3.3333, 1.3333, 0.5128]
    assert w[1].boosted_minority == pytest.approx(w[1].plain * 1.2)
    assert w[1].boosted_half == pytest.approx(w[1].plain)


def test_written_files_read_back(spark, small_dir, tmp_path):
    preds = ev.export_ensemble_predictions(spark, small_dir, str(tmp_path / "preds"))
    assert preds.columns == ["id", "label"]
    assert preds.count() == ev.ensemble_labels(spark, small_dir).count()
    header = next(p for p in (tmp_path / "preds").glob("part-*.csv")).read_text().splitlines()[0]
    assert header == "id,label"
    path = str(tmp_path / "metrics")
    written = ev.fold_reports(spark, small_dir)
    back = ev.write_fold_metrics(spark, small_dir, path)
    assert sorted(back.collect()) == sorted(written.select(*back.columns).collect())
    ev.write_metric_records(written.filter(F.col("fold") == 1), path)
    assert ev.read_metric_records(spark, path).count() == written.count()


def test_runs_on_different_tables_keep_apart(spark, small_dir, tiny_dir):
    first = ev.write_fold_metrics(spark, small_dir)
    rows = first.count()
    ev.write_fold_metrics(spark, tiny_dir)
    assert first.count() == rows


def test_member_without_rows_has_all_cells(spark):
    rows = spark.createDataFrame([("a", 0, 1)], "member string, actual int, predicted int")
    members = spark.createDataFrame([("a",), ("b",)], "member string")
    cells = mt.confusion_cells(rows, ["member"], groups=members).collect()
    assert len(cells) == 18 and sum(c.posts for c in cells if c.member == "b") == 0
