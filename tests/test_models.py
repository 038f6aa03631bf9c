"""The default model scores later applications well above chance, never
sees identifiers or the label, and is repeatable."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from creditmart.plans import models
from creditmart.schemas import FEATURE_COLUMNS


def test_holdout_auc_and_repeatability(spark, sf_medium, tmp_path):
    first = models.default_model_scoring(spark, sf_medium, model_dir=str(tmp_path / "m1"))
    scored = first.withColumn("label", F.col("label").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    assert auc >= 0.65
    rows = first.where(F.col("score").between(0, 1)).count()
    assert rows == first.count() > 0
    again = models.default_model_scoring(spark, sf_medium, model_dir=str(tmp_path / "m2"))
    a = {(r.loan_id, r.feature_snapshot_date): r.score for r in first.collect()}
    b = {(r.loan_id, r.feature_snapshot_date): r.score for r in again.collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)
    model = models.load_default_model(str(tmp_path / "m1"))
    used = model.stages[0].getInputCols()
    assert used == [f"x_{c}" for c in FEATURE_COLUMNS]


def test_time_ordered_folds_never_train_on_the_future():
    import datetime as dt
    months = [dt.date(2023, m, 1) for m in range(1, 13)]
    for train_end, valid_start, valid_end in models.time_ordered_folds(months, 3, 3):
        assert train_end < valid_start <= valid_end


def test_time_ordered_cross_validation_reports_each_fold(spark, sf_small):
    out = models.default_model_training_at_scale(spark, sf_small, folds=2, horizon=3).collect()
    assert {r.model for r in out} == {"logistic_l2_0.01", "logistic_l2_0.1", "logistic_l2_1.0",
                                      "gbt_depth_3"}
    for r in out:
        assert r.train_end < r.valid_start <= r.valid_end
        assert 0.0 <= r.auc <= 1.0 and 0.0 <= r.mean_auc <= 1.0
    assert sorted({r.fold for r in out}) == [1, 2]


def test_rows_are_prepared_once_per_fold(spark, sf_small, monkeypatch):
    fits = []
    fit = models.Imputer.fit
    monkeypatch.setattr(models.Imputer, "fit", lambda *args: fits.append(1) or fit(*args))
    models.default_model_training_at_scale(spark, sf_small, folds=2, horizon=3)
    assert len(fits) == 2
