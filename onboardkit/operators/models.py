"""Personalisation models trained with Spark ML on early onboarding activity.

Features are built with DataFrame aggregates keyed by user (one shuffle
over the daily activity counts), and the estimators are Spark ML's
distributed ones, so training scales with the cluster.  Train and test
users are split by a hash of the user id, which is stable across runs and
independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onboardkit.config import SEGMENT_SELLERS
from onboardkit.functions.arms import uniform_draw
from onboardkit.operators.habit import fits_day_mask, qualifying_column
from onboardkit.session import work_location

EARLY_DAYS = 7
ACTIVITY_FEATURES = ("early_rows", "early_active_days", "early_collections",
                     "early_last_day", "early_seller_rows", "rows_before_login")
PROFILE_CATEGORIES = ("country", "acquisition_channel", "device_os")


def _active_days(start: int, end: int) -> F.Column:
    """Distinct dates with rows among the day offsets start..end."""
    inside = F.col("diff_days").between(start, end)
    if not fits_day_mask(start, end):
        return F.count_distinct(F.when(inside, F.col("transaction_dt")))
    bit = F.expr(f"shiftleft(CAST(1 AS BIGINT), CAST(diff_days - {int(start)} AS INT))")
    return F.coalesce(F.bit_count(F.bit_or(F.when(inside, bit))), F.lit(0))


def early_activity_features(activity: DataFrame, days: int = EARLY_DAYS, more: tuple[F.Column, ...] = ()) -> DataFrame:
    """Per user: rows, active days, collections and last active day in days 0..days-1.

    ``more`` are further aggregates, computed in the same pass.

    Rows labelled as a seller's are counted too; the segment voted over all
    transactions is not used, since it isn't known yet after the first days.

    ``activity`` is the (user, segment, date) daily counts with ``diff_days``.
    The collection count is the sellers' rule column of the daily counts.
    """
    early = F.col("diff_days").between(0, days - 1)
    return activity.groupBy("user_id").agg(
        F.coalesce(F.sum(F.when(early, F.col("n_rows"))), F.lit(0)).cast("double").alias("early_rows"),
        _active_days(0, days - 1).cast("double").alias("early_active_days"),
        F.coalesce(F.sum(F.when(early, F.col(qualifying_column(1)))), F.lit(0)).cast("double")
        .alias("early_collections"),
        F.coalesce(F.max(F.when(early, F.col("diff_days"))), F.lit(-1)).cast("double")
        .alias("early_last_day"),
        F.coalesce(F.sum(F.when(early & (F.col("segment") == SEGMENT_SELLERS), F.col("n_rows"))), F.lit(0))
        .cast("double").alias("early_seller_rows"),
        F.coalesce(F.sum(F.when(F.col("diff_days") < 0, F.col("n_rows"))), F.lit(0)).cast("double")
        .alias("rows_before_login"), *more)


def profile_features(current_users: DataFrame, reference_year: int = 2024) -> DataFrame:
    """Profile columns with impossible birth years treated as unknown."""
    age = F.lit(reference_year) - F.col("birth_year")
    valid_age = F.when(age.between(14, 100), age.cast("double"))
    return current_users.select(
        "user_id", *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in PROFILE_CATEGORIES],
        F.coalesce(valid_age, F.lit(0.0)).alias("age"),
        valid_age.isNull().cast("double").alias("age_unknown"))


def _stored(features: DataFrame) -> DataFrame:
    """Write features to the shared checkpoint folder, as fitting and scoring read them many times."""
    path = work_location(features.sparkSession, "model_features")
    features.write.parquet(path)
    return features.sparkSession.read.schema(features.schema).parquet(path)


def _training_frame(base: DataFrame, activity: DataFrame, users: DataFrame | None,
                    label: F.Column, test_share: float, seed: int,
                    days: int = EARLY_DAYS) -> DataFrame:
    feats = base.join(early_activity_features(activity, days), "user_id", "left") \
        .fillna(0.0, subset=list(ACTIVITY_FEATURES))
    if users is not None:
        feats = feats.join(profile_features(users), "user_id", "left") \
            .fillna("unknown", subset=list(PROFILE_CATEGORIES)) \
            .fillna({"age": 0.0, "age_unknown": 1.0})
    return _stored(feats.withColumn("label", label.cast("double"))
                   .withColumn("split", F.when(uniform_draw("user_id", seed) < test_share, "test")
                               .otherwise("train")))


def _classifier(with_profile: bool) -> Pipeline:
    stages, inputs = [], list(ACTIVITY_FEATURES)
    if with_profile:
        for c in PROFILE_CATEGORIES:
            stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
            stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec",
                                        handleInvalid="keep"))
            inputs.append(f"{c}_vec")
        inputs += ["age", "age_unknown"]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="raw_features"))
    stages.append(StandardScaler(inputCol="raw_features", outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label",
                                     maxIter=50, regParam=0.01))
    return Pipeline(stages=stages)


def train_and_score(frame: DataFrame, with_profile: bool, score_name: str) -> tuple[DataFrame, float]:
    """Fit on the labelled train split, score every user; return scores and test AUC."""
    model = _classifier(with_profile).fit(
        frame.where((F.col("split") == "train") & F.col("label").isNotNull()))
    scored = model.transform(frame).withColumn(
        score_name, vector_to_array("probability")[1])
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC")
    test = scored.where((F.col("split") == "test") & F.col("label").isNotNull())
    auc = evaluator.evaluate(test) if not test.isEmpty() else float("nan")
    return scored, auc


def habit_propensity(metrics: DataFrame, activity: DataFrame, users: DataFrame,
                     test_share: float = 0.2, seed: int = 7) -> tuple[DataFrame, float]:
    """Score each user's chance of forming a habit from the first days' activity."""
    frame = _training_frame(metrics, activity, users, F.col("habito_calc"), test_share, seed)
    scored, auc = train_and_score(frame, True, "habit_score")
    return scored.select("user_id", "segment", "split", F.col("label").cast("int")
                         .alias("habito_calc"), "habit_score"), auc


def drop_risk(onboarding: DataFrame, activity: DataFrame, users: DataFrame,
              test_share: float = 0.2, seed: int = 11) -> tuple[DataFrame, float]:
    """Score each onboarded user's risk of not returning (``return`` = 0).

    Only the profile and the activity up to the day of first login are used:
    later activity already shows that the user returned. Users whose return is
    unknown are scored but not learned from; their ``dropped`` is NULL.
    """
    frame = _training_frame(onboarding.select("user_id", "return"), activity, users,
                            F.col("return") == 0, test_share, seed, days=1)
    scored, auc = train_and_score(frame, True, "drop_risk")
    return scored.select("user_id", "split", F.col("label").cast("int")
                         .alias("dropped"), "drop_risk"), auc


CLUSTER_FEATURES = ACTIVITY_FEATURES + ("window_rows", "window_active_days", "window_collections")


def behaviour_clusters(metrics: DataFrame, activity: DataFrame, k: int = 5,
                       seed: int = 3, window_end: int = 30) -> DataFrame:
    """K-means clusters of users by early and first-window transaction patterns."""
    in_window = F.col("diff_days").between(0, window_end)
    window = (
        F.coalesce(F.sum(F.when(in_window, F.col("n_rows"))), F.lit(0)).cast("double")
        .alias("window_rows"),
        _active_days(0, window_end).cast("double").alias("window_active_days"),
        F.coalesce(F.sum(F.when(in_window, F.col(qualifying_column(1)))), F.lit(0))
        .cast("double").alias("window_collections"))
    feats = _stored(metrics.select("user_id", "segment", "ab_group")
                    .join(early_activity_features(activity, more=window), "user_id", "left")
                    .fillna(0.0, subset=list(CLUSTER_FEATURES)))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"log_{c}" for c in CLUSTER_FEATURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=30),
    ])
    logged = feats.withColumns({f"log_{c}": F.log1p(F.greatest(F.col(c), F.lit(0.0)))
                                for c in CLUSTER_FEATURES})
    model = pipeline.fit(logged)
    return model.transform(logged).select(
        "user_id", "segment", "ab_group", F.col("cluster").cast("int"), *CLUSTER_FEATURES)


__all__ = ["behaviour_clusters", "drop_risk", "early_activity_features",
           "habit_propensity", "profile_features", "train_and_score"]
