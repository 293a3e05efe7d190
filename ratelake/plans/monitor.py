"""How well the stored rating model still predicts: its error per day over the topic.

The model is fitted once and stored; the stream scores each rated message with the stored
one. Only sums per day are kept as state, so a late message still counts on its own day,
and every micro-batch brings the table of all days up to date.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.functions.json_codec import decode_records
from ratelake.operators.filters import rated_filter
from ratelake.plans.messages import topic_table
from ratelake.plans.models import linear_prediction, trained_linear_model
from ratelake.schemas import FEATURE_COLUMNS
from ratelake.session import new_run_dir
from ratelake.sources.topic import FolderTopic, KafkaTopic, subscribe
from ratelake.streaming.consumer import BOUNDED, Trigger, read_snapshot, start_snapshots

DAILY_ERROR_SCHEMA = "day date, n_scored long, mean_rating double, mean_prediction double, rmse double"


def daily_error(records: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Per UTC day of the records' time: messages scored, mean rating and prediction, RMSE.

    Messages without a rating or without any of the features are not scored. Works on
    batches and streams.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86_400).cast("int"))
    messages = rated_filter(decode_records(records, keep=("timestamp",))).dropna(subset=FEATURE_COLUMNS)
    scored = messages.select(day.alias("day"), "avg_rating", linear_prediction(model).alias("prediction"))
    error = F.col("avg_rating") - F.col("prediction")
    return scored.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg("avg_rating").alias("mean_rating"),
        F.avg("prediction").alias("mean_prediction"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )


def monitor_model(
    spark: SparkSession,
    topic: FolderTopic | KafkaTopic,
    model_path: str,
    root: str,
    trigger: Trigger = BOUNDED,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Score the topic with the model stored at `model_path`, from where the last run under
    `root` ended; returns the daily figures so far."""
    records = subscribe(spark, topic, max_per_trigger)
    table = daily_error(records, LinearRegressionModel.load(model_path))
    start_snapshots(table, f"{root}/daily", f"{root}/checkpoint", trigger).awaitTermination()
    return read_snapshot(spark, f"{root}/daily", DAILY_ERROR_SCHEMA)


def daily_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the rating model, then score the topic's messages with it. Without any
    rated listing there is no model and no day."""
    root = new_run_dir(spark, "model-monitor")
    model = trained_linear_model(spark, data_dir)
    if model is None:
        return spark.createDataFrame([], DAILY_ERROR_SCHEMA)
    model.save(f"{root}/model")
    return monitor_model(spark, topic_table(spark, data_dir), f"{root}/model", root)
