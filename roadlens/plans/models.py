"""Learned models with Spark ML: severe-injury risk of a person, fatality
risk of a crash from road conditions, and map clusters of crash locations.

Training, scoring and evaluation are distributed Spark ML stages (string
indexing, one-hot encoding, logistic regression, k-means); rows are split
into training and held-out sets by crash id, so all persons of a crash land
on the same side.  Fitted models are saved to a new folder the caller names
(an existing folder is never replaced).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import labels as L
from roadlens.operators.joins import join_growing
from roadlens.plans.reports import current_reports
from roadlens.session import scratch_folder
from roadlens.sources.tables import PERSONS, REPORTS, UNITS, distinct_rows, read_table

UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]
SEVERE = ("KILLED", "SUSPECTED SERIOUS INJURY")

# Person and vehicle attributes known without the outcome; injury and death
# counts, the severity itself and the time of death are never features.
PERSON_CATEGORIES = (
    "PRSN_TYPE_ID", "PRSN_OCCPNT_POS_ID", "PRSN_EJCT_ID", "PRSN_REST_ID", "PRSN_AIRBAG_ID",
    "PRSN_HELMET_ID", "PRSN_GNDR_ID", "PRSN_ALC_RSLT_ID", "PRSN_DRG_RSLT_ID", "PRSN_SOL_FL",
    "DRVR_LIC_TYPE_ID",
)
UNIT_CATEGORIES = (
    "UNIT_DESC_ID", "VEH_BODY_STYL_ID", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID",
    "CONTRIB_FACTR_1_ID", "VEH_TRVL_DIR_ID",
)
CONDITION_CATEGORIES = ("WTHR_COND_ID", "LIGHT_COND_ID", "speed_band")


log = logging.getLogger(__name__)


def metrics_path(model_path: str) -> str:
    """Folder holding the held-out metrics of the model saved at ``model_path``."""
    return model_path.rstrip("/") + "_metrics"


@dataclass
class FittedModel:
    model: PipelineModel
    scored: DataFrame
    auc: float
    path: str | None


def _holdout(crash_id: str = "CRASH_ID", buckets: int = 5):
    """Rows whose crash id modulo ``buckets`` is 0 are held out for scoring."""
    return (F.col(crash_id) % buckets) == 0


def _classifier(categories, numeric=()) -> Pipeline:
    indexed = [f"{c}_idx" for c in categories]
    encoded = [f"{c}_vec" for c in categories]
    stages = [StringIndexer(inputCols=list(categories), outputCols=indexed, handleInvalid="keep"),
              OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep")]
    inputs = list(encoded)
    if numeric:
        imputed = [f"{c}_imp" for c in numeric]
        stages.append(Imputer(inputCols=list(numeric), outputCols=imputed, strategy="median"))
        inputs += imputed
    stages += [VectorAssembler(inputCols=inputs, outputCol="features"),
               LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)]
    return Pipeline(stages=stages)


def _fit_and_score(rows: DataFrame, pipeline: Pipeline, keys, model_path: str | None) -> FittedModel:
    """Fit on the training crashes, score and evaluate the held-out ones.

    The prepared rows are persisted while the stages fit (indexers, imputer
    and the regression each pass over them), so the joins behind them run
    once; the returned scores are recomputed lazily from the sources.
    """
    cats = [s for s in pipeline.getStages() if isinstance(s, StringIndexer)][0].getInputCols()
    prepared = rows.fillna("(missing)", subset=list(cats))
    cached = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = pipeline.fit(cached.where(~_holdout()))
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                            metricName="areaUnderROC").evaluate(model.transform(cached.where(_holdout())))
        if model_path:
            model.write().save(model_path)
            # The held-out quality is kept beside the model it describes.
            rows.sparkSession.createDataFrame([("areaUnderROC", float(auc))], "metric string, value double") \
                .coalesce(1).write.json(metrics_path(model_path))
    finally:
        cached.unpersist()
    log.info("held-out area under the ROC curve: %.4f", auc)
    predicted = model.transform(prepared.where(_holdout()))
    scored = predicted.select(*keys, vector_to_array("probability")[1].alias("probability"))
    return FittedModel(model, scored, auc, model_path)


def severe_injury_rows(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct persons matched to their unit, known severity, with a 0/1 label."""
    u = distinct_rows(units, UNITS, *UNIT_CATEGORIES)
    p = (distinct_rows(persons, PERSONS, "PRSN_INJRY_SEV_ID", "PRSN_AGE", "PRSN_BAC_TEST_RSLT", *PERSON_CATEGORIES)
         .where(F.col("PRSN_INJRY_SEV_ID").isNotNull() & (F.col("PRSN_INJRY_SEV_ID") != "UNKNOWN"))
         .select(*UNIT_KEY, "PRSN_NBR", "PRSN_INJRY_SEV_ID", "PRSN_AGE", *PERSON_CATEGORIES,
                 L.bac_decimal().cast("double").alias("bac"),
                 L.age_band().alias("age_band")))
    rows = join_growing(p, u, UNIT_KEY)
    return (rows.withColumn("label", F.col("PRSN_INJRY_SEV_ID").isin(*SEVERE).cast("double"))
                .withColumn("age", F.when(F.col("PRSN_AGE").between(0, 120), F.col("PRSN_AGE")).cast("double"))
                .drop("PRSN_INJRY_SEV_ID", "PRSN_AGE"))


def fit_injury_severity_model(units: DataFrame, persons: DataFrame, model_path: str | None = None) -> FittedModel:
    """Probability that a person is killed or seriously injured.

    Trained on crashes whose id mod 5 is not 0 and scored on the others;
    the model is saved to ``model_path`` and its held-out AUC returned.
    """
    pipeline = _classifier((*PERSON_CATEGORIES, *UNIT_CATEGORIES, "age_band"), numeric=("age", "bac"))
    return _fit_and_score(severe_injury_rows(units, persons), pipeline, ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"],
                          model_path)


def fatal_condition_rows(reports: DataFrame, units: DataFrame) -> DataFrame:
    """Current crash reports with weather, light, speed band and a fatal label.

    Crashes without unit rows are left out: whether anybody died is not known.
    """
    cur = current_reports(reports, ("WTHR_COND_ID", "LIGHT_COND_ID", "SPEED_LIMIT"))
    fatal = units.groupBy("CRASH_ID").agg(F.max((F.coalesce("DEATH_CNT", F.lit(0)) >= 1).cast("double")).alias("label"))
    speed = F.when(F.col("SPEED_LIMIT") > 0, (F.floor(F.col("SPEED_LIMIT") / 10) * 10).cast("string")) \
             .otherwise(F.lit("not reported"))
    return (join_growing(cur, fatal, "CRASH_ID")
               .select("CRASH_ID", "WTHR_COND_ID", "LIGHT_COND_ID", speed.alias("speed_band"),
                       F.when(F.col("SPEED_LIMIT") > 0, F.col("SPEED_LIMIT")).cast("double").alias("speed_limit"),
                       "label"))


def fit_fatal_crash_condition_model(reports: DataFrame, units: DataFrame,
                                    model_path: str | None = None) -> FittedModel:
    """Probability that a crash is fatal from weather, light and posted speed.

    Trained on crashes whose id mod 5 is not 0 and scored on the others.
    """
    pipeline = _classifier(CONDITION_CATEGORIES, numeric=("speed_limit",))
    return _fit_and_score(fatal_condition_rows(reports, units), pipeline, ["CRASH_ID"], model_path)


def crash_location_clusters(reports: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """k-means clusters of current crash locations; each crash with its centre."""
    cur = current_reports(reports, ("LATITUDE", "LONGITUDE")).where(
        F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull())
    points = VectorAssembler(inputCols=["LATITUDE", "LONGITUDE"], outputCol="features").transform(cur)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(points)
    centres = points.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centre_lat double, centre_lon double")
    return (model.transform(points).select("CRASH_ID", "LATITUDE", "LONGITUDE", "cluster")
                 .join(F.broadcast(centres), "cluster"))


# ---------------------------------------------------------------- loaders

def injury_severity_model_from(spark: SparkSession, d: str) -> DataFrame:
    fitted = fit_injury_severity_model(read_table(spark, d, UNITS), read_table(spark, d, PERSONS),
                                       scratch_folder(spark, "injury_severity_model"))
    return fitted.scored


def fatal_crash_condition_model_from(spark: SparkSession, d: str) -> DataFrame:
    fitted = fit_fatal_crash_condition_model(read_table(spark, d, REPORTS), read_table(spark, d, UNITS),
                                             scratch_folder(spark, "fatal_crash_condition_model"))
    return fitted.scored.withColumn("held_out_auc", F.lit(fitted.auc))


def crash_location_clusters_from(spark: SparkSession, d: str) -> DataFrame:
    return crash_location_clusters(read_table(spark, d, REPORTS))
