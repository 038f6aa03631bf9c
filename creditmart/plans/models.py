"""Default-probability models on the training table, with Spark ML.

Features are the 40 published feature columns only, never identifiers,
dates or the label. Missing values are kept: each feature gets a missing
indicator and NULL or NaN is imputed with the training median, so no row is
dropped. Training, tuning and scoring run as distributed Spark ML jobs.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    Imputer,
    StandardScaler,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.plans.mart import Mart
from creditmart.schemas import FEATURE_COLUMNS
from creditmart.sources.calendar import month_list, to_date
from creditmart.sources.files import materialize, new_lake_dir

SEED = 611


def model_inputs(model_rows: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Features as doubles (NaN for missing) plus a 0/1 missing indicator each."""
    cols = []
    for c in features:
        v = F.col(c).cast("double")
        missing = v.isNull() | F.isnan(v)
        cols.append(F.when(missing, F.lit(float("nan"))).otherwise(v).alias(f"x_{c}"))
        cols.append(missing.cast("double").alias(f"m_{c}"))
    return model_rows.select("loan_id", "feature_snapshot_date", "label", *cols)


def _preparation(features: Sequence[str]) -> Pipeline:
    raw = [f"x_{c}" for c in features]
    imputed = [f"i_{c}" for c in features]
    imputer = Imputer(inputCols=raw, outputCols=imputed, strategy="median", missingValue=float("nan"))
    assembler = VectorAssembler(inputCols=[*imputed, *[f"m_{c}" for c in features]],
                                outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    return Pipeline(stages=[imputer, assembler, scaler])


def _vectors(preparation: PipelineModel, data: DataFrame) -> DataFrame:
    """What estimators learn from, kept for several passes. It stays on the executors'
    disks, as estimators keep their own form of it in memory."""
    return preparation.transform(data).select("label", "features").persist(StorageLevel.DISK_ONLY)


def winsorize(train: DataFrame, frames: Sequence[DataFrame], features: Sequence[str],
              lower: float = 0.01, upper: float = 0.99) -> list[DataFrame]:
    """Clip every feature to its training ``lower``/``upper`` quantiles.

    The quantiles come from one pass of Spark's quantile sketches over the
    training rows; only the two bounds per feature (a list bounded by the
    number of features) reach the driver.
    """
    cols = [f"x_{c}" for c in features]
    present = train.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) for c in cols])
    bounds = present.approxQuantile(cols, [lower, upper], 1e-4)
    out = []
    for df in frames:
        clipped = {}
        for c, (lo, hi) in zip(cols, bounds):
            v = F.col(c)
            clipped[c] = F.when(F.isnan(v), v).otherwise(F.least(F.greatest(v, F.lit(lo)), F.lit(hi)))
        out.append(df.withColumns(clipped))
    return out


def fitted(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """The model as saved and loaded again. A model fresh from training keeps a
    summary that holds the session, which Spark can't always send to tasks."""
    path = new_lake_dir(train.sparkSession, "model")
    pipeline.fit(train).write().save(path)
    return PipelineModel.load(path)


def _gbt() -> GBTClassifier:
    return GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=3,
                         stepSize=0.1, seed=SEED)


def _logistic(reg: float) -> LogisticRegression:
    return LogisticRegression(labelCol="label", featuresCol="features", regParam=reg,
                              elasticNetParam=0.0, maxIter=100)


def _scoring_estimator():
    return GBTClassifier(labelCol="label", featuresCol="features", maxIter=60, maxDepth=3,
                         stepSize=0.05, minInstancesPerNode=20, seed=SEED)


def default_model_scoring(spark: SparkSession, source_dir: str,
                          train_until: str | dt.date = "2024-06-01",
                          model_dir: str | None = None) -> DataFrame:
    """Train on applications up to ``train_until`` and score later ones.

    The fitted pipeline and its feature list are saved under ``model_dir``
    (a fresh folder under the shared scratch root by default), together with
    the holdout area under the ROC curve.
    """
    data = materialize(model_inputs(Mart(spark, source_dir).model_dataset))
    cutoff = F.lit(to_date(train_until))
    train = data.where(F.col("feature_snapshot_date") <= cutoff)
    holdout = data.where(F.col("feature_snapshot_date") > cutoff)
    train, holdout = winsorize(train, [train, holdout], FEATURE_COLUMNS)
    preparation = _preparation(FEATURE_COLUMNS).fit(train)
    vectors = _vectors(preparation, train)
    model = PipelineModel([*preparation.stages, _scoring_estimator().fit(vectors)])
    vectors.unpersist()
    scored = model.transform(holdout).select(
        "loan_id", "feature_snapshot_date", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].cast("double").alias("score"))
    folder = model_dir or new_lake_dir(spark, "default-model")
    model.write().overwrite().save(f"{folder}/pipeline")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                        metricName="areaUnderROC").evaluate(scored)
    meta = {"features": list(FEATURE_COLUMNS), "train_until": str(to_date(train_until)),
            "holdout_auc": auc, "seed": SEED}
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode(
        "overwrite").text(f"{folder}/metadata")
    return scored


def load_default_model(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path}/pipeline")


def time_ordered_folds(months: Sequence[dt.date], folds: int, horizon: int
                       ) -> list[tuple[dt.date, dt.date, dt.date]]:
    """Expanding-window folds: (train_end, valid_start, valid_end), each
    validating on the ``horizon`` months after its training window."""
    out = []
    for k in range(folds, 0, -1):
        end = len(months) - (k - 1) * horizon
        start = end - horizon
        if start < 1:
            continue
        out.append((months[start - 1], months[start], months[end - 1]))
    return out


def default_model_training_at_scale(spark: SparkSession, source_dir: str, folds: int = 3,
                                    horizon: int = 3) -> DataFrame:
    """Cross-validate candidate models with time-ordered folds.

    Every fold trains on all months up to its cut and validates on the
    following months, so no fold ever trains on the future. Rows are prepared
    once per fold, and each candidate is fitted to them; the result lists the holdout area under the ROC
    curve of every candidate and fold, plus each candidate's mean.
    """
    data = materialize(model_inputs(Mart(spark, source_dir).model_dataset))
    months = month_list("2023-01-01", "2025-01-01")
    candidates = {
        "logistic_l2_0.01": _logistic(0.01),
        "logistic_l2_0.1": _logistic(0.1),
        "logistic_l2_1.0": _logistic(1.0),
        "gbt_depth_3": _gbt(),
    }
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                              metricName="areaUnderROC")
    rows = []
    for i, (train_end, valid_start, valid_end) in enumerate(
            time_ordered_folds(months, folds, horizon)):
        train = data.where(F.col("feature_snapshot_date") <= F.lit(train_end))
        valid = data.where(F.col("feature_snapshot_date").between(F.lit(valid_start),
                                                                  F.lit(valid_end)))
        preparation = _preparation(FEATURE_COLUMNS).fit(train)
        train, valid = _vectors(preparation, train), _vectors(preparation, valid)
        for name, estimator in candidates.items():
            model = fitted(Pipeline(stages=[estimator.copy()]), train)
            scored = model.transform(valid).select(
                "label", vector_to_array("probability")[1].alias("score"))
            rows.append((name, i + 1, train_end, valid_start, valid_end,
                         float(evaluator.evaluate(scored))))
        train.unpersist()
        valid.unpersist()
    folds_df = spark.createDataFrame(
        rows, "model string, fold int, train_end date, valid_start date, valid_end date, "
              "auc double")
    mean = folds_df.groupBy("model").agg(F.avg("auc").alias("mean_auc"))
    return folds_df.join(mean, "model").orderBy("model", "fold")
