"""Models over the lake: a bot-account classifier and an hourly activity
forecast, both trained with Spark ML on features Spark aggregates from the
landed tables."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.operators.partials import rollup
from changelake.sources.tables import read_table

# Per-user behaviour features for the bot classifier.
USER_FEATURES = [
    "log_events", "edit_share", "new_share", "minor_share", "log_mean_abs_bytes",
    "wiki_count", "title_repeat", "active_hours_share", "night_share", "main_namespace_share",
]


def user_behaviour(events: DataFrame) -> DataFrame:
    """One row per user (exact text) with behaviour features and ``label`` =
    whether most of the user's events carry the bot flag."""
    per_user = events.where(F.col("user").isNotNull()).groupBy("user").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("event_type") == "edit").alias("_edits"),
        F.count_if(F.col("event_type") == "new").alias("_new"),
        F.count_if(F.col("is_minor")).alias("_minor"),
        F.avg(F.abs("bytes_changed")).alias("_abs"),
        F.approx_count_distinct("wiki").alias("wiki_count"),
        F.approx_count_distinct("title").alias("_titles"),
        F.approx_count_distinct(F.date_trunc("hour", "event_time")).alias("_hours"),
        F.count_if(F.hour("event_time") < 6).alias("_night"),
        F.count_if(F.col("namespace") == 0).alias("_main"),
        F.count_if(F.col("is_bot")).alias("_bot"),
    )
    n = F.col("_n")
    return per_user.select(
        "user",
        F.log1p(n).alias("log_events"),
        (F.col("_edits") / n).alias("edit_share"),
        (F.col("_new") / n).alias("new_share"),
        (F.col("_minor") / n).alias("minor_share"),
        F.log1p(F.coalesce("_abs", F.lit(0.0))).alias("log_mean_abs_bytes"),
        F.col("wiki_count").cast("double").alias("wiki_count"),
        (1 - F.col("_titles") / n).alias("title_repeat"),
        (F.col("_hours") / n).alias("active_hours_share"),
        (F.col("_night") / n).alias("night_share"),
        (F.col("_main") / n).alias("main_namespace_share"),
        n.alias("events"),
        (F.col("_bot") * 2 > n).cast("double").alias("label"),
    )


def bot_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=USER_FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def split_users(users: DataFrame, test_share: float = 0.25, buckets: int = 100):
    """Deterministic train/test split by a hash of the user name."""
    bucket = F.pmod(F.xxhash64("user"), F.lit(buckets))
    test = bucket < int(test_share * buckets)
    return users.where(~test), users.where(test)


def bot_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every user's bot probability from editing behaviour, trained on
    the is_bot flag; ``unflagged_bot`` marks likely bots whose events are
    not flagged."""
    users = user_behaviour(read_table(spark, tables_dir, "landed_events"))
    train, _ = split_users(users)
    model = bot_pipeline().fit(train)
    scored = model.transform(users)
    probability = F.get(vector_to_array("probability"), 1)
    return scored.select(
        "user", "events", (F.col("label") == 1).alias("flagged_bot"),
        probability.alias("bot_probability"),
        ((probability >= 0.5) & (F.col("label") == 0)).alias("unflagged_bot"),
    )


FORECAST_LAGS = [1, 2, 3, 24]


def hourly_features(partials: DataFrame) -> DataFrame:
    """One row per wiki and hour with events, and for the hour after each of
    those: its events (0 if it had none), the events of earlier hours and the
    mean of the 24 hours before.

    Windows range over time, so hours without events need no rows, and a stray
    event time decades away adds two rows."""
    hourly = rollup(partials.withColumn("hour_start", F.date_trunc("hour", "window_start")), ["hour_start", "wiki"])
    seen = hourly.select("wiki", "hour_start", F.col("event_count").cast("double").alias("events"))
    after = seen.select("wiki", F.col("hour_start") + F.expr("INTERVAL 1 HOUR"), F.lit(0.0))
    hours = seen.union(after).groupBy("wiki", "hour_start").agg(F.sum("events").alias("events"))
    by_hour = Window.partitionBy("wiki").orderBy(F.unix_seconds("hour_start"))
    past = lambda first, last: F.coalesce(F.sum("events").over(by_hour.rangeBetween(-first * 3600, -last * 3600)), F.lit(0.0))
    return hours.select("*", *[past(lag, lag).alias(f"lag_{lag}") for lag in FORECAST_LAGS], (past(24, 1) / 24).alias("mean_24"))


def fit_forecast(features: DataFrame) -> PipelineModel:
    """A linear model of an hour's events on the hours before."""
    inputs = [f"lag_{lag}" for lag in FORECAST_LAGS] + ["mean_24"]
    stages = [VectorAssembler(inputCols=inputs, outputCol="features"), LinearRegression(featuresCol="features", labelCol="events", regParam=0.1)]
    return Pipeline(stages=stages).fit(features)


def activity_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next hour's events per wiki: a linear model on lagged hourly counts,
    fitted on all wikis' history, applied to the hour after each wiki's last."""
    features = hourly_features(read_table(spark, tables_dir, "landed_partials"))
    latest = F.max("hour_start").over(Window.partitionBy("wiki"))
    marked = features.withColumn("_next", F.col("hour_start") == latest)
    predicted = fit_forecast(marked.where(~F.col("_next"))).transform(marked.where("_next"))
    return predicted.select(
        "wiki", F.col("hour_start").alias("forecast_hour"), F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_events"),
        F.col("lag_1").alias("last_hour_events"),
    )
