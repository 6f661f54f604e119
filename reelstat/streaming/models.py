"""Streaming jobs that apply, monitor and refit the rating models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.frames import create_local_df
from reelstat.operators.outliers import drop_outliers
from reelstat.plans.cleaning import POINT_COLUMNS, filter_complete_films
from reelstat.plans.rating_models import (
    MAIN_ESTIMATES_SCHEMA,
    PREDICTION,
    fit_main_model,
    with_gross_billions,
    with_residuals,
)
from reelstat.regression.model import LinearModel
from reelstat.sources.batch_tables import BatchTable, SnapshotTable, RunningTotalsTable
from reelstat.streaming.arrivals import deduplicate_stream
from reelstat.streaming.job import ROCKSDB_STATE_STORE_CONF, StatefulJob

SCORE_SCHEMA = (
    "message_id bigint, title string, year int, status string, predicted_rating double"
)
DAILY_ERROR_SCHEMA = (
    "sent_day date, n bigint, late_messages bigint, total_miss double, within_half bigint,"
    " within_one bigint"
)
TRAINING_POINT_SCHEMA = "length int, rank_in_year int, imdb_rating double, n bigint"


def _deduplicate_messages(
    feed_df: DataFrame, model: LinearModel, *columns: str
) -> DataFrame:
    """Deduplicate messages. Redeliveries are identical, so state needs only the columns in use."""
    required_columns = dict.fromkeys(["message_id", *columns, *model.inputs])
    return deduplicate_stream(with_gross_billions(feed_df).select(*required_columns))


class RatingPredictionJob(StatefulJob):
    """Appends one predicted rating per message, using the model saved in ``model_folder``.

    The job pins a copy of the model on its first start, so retraining does not affect its scores.
    """

    settings = ROCKSDB_STATE_STORE_CONF

    def __init__(self, spark: SparkSession, folder: str, model_folder: str):
        super().__init__(spark, folder)
        self._model = LinearModel.pinned(spark, model_folder, f"{folder}/pinned_model")
        self._scores = BatchTable(spark, f"{folder}/scores", SCORE_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _deduplicate_messages(stream_df, self._model, "title", "year")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._scores.write(self._model.score(batch_df, PREDICTION), batch_id)

    def result(self) -> DataFrame:
        return self._scores.read()


class DailyModelErrorsJob(StatefulJob):
    """Tracks a saved model's error metrics by message send date.

    There is no watermark. Each day is stored as running totals, so arbitrarily late messages still
    update their day. The model is pinned as in ``RatingPredictionJob``.
    """

    settings = ROCKSDB_STATE_STORE_CONF

    def __init__(self, spark: SparkSession, folder: str, model_folder: str):
        super().__init__(spark, folder)
        self._model = LinearModel.pinned(spark, model_folder, f"{folder}/pinned_model")
        self._days = RunningTotalsTable(
            spark, f"{folder}/days", DAILY_ERROR_SCHEMA, ["sent_day"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        rated_df = stream_df.dropna(subset=["sent_at", "imdb_rating"])
        return _deduplicate_messages(
            rated_df, self._model, "sent_at", "received_at", "imdb_rating"
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        abs_error = F.abs("residual")
        increments_df = with_residuals(batch_df, self._model).select(
            F.to_date("sent_at").alias("sent_day"),
            F.lit(1).alias("n"),
            (F.to_date("received_at") > F.to_date("sent_at"))
            .cast("int")
            .alias("late_messages"),
            abs_error.alias("total_miss"),
            (abs_error <= 0.5).cast("int").alias("within_half"),
            (abs_error <= 1.0).cast("int").alias("within_one"),
        )
        self._days.add(increments_df, batch_id)

    def result(self) -> DataFrame:
        n = F.col("n")
        return self._days.read().select(
            "sent_day",
            n,
            "late_messages",
            (F.col("total_miss") / n).alias("mae"),
            *(
                (F.col(column) * 100 / n).alias(column)
                for column in ("within_half", "within_one")
            ),
        )


class ModelRefitJob(StatefulJob):
    """Refits the main model on all clean films seen so far.

    New rows shift the outlier fences for length, which can exclude or re-include earlier rows.
    The job therefore stores the count of distinct films per length, rank and rating, then drops
    outliers and refits from these counts after every batch. The deduplication state holds these
    three values and a digest of the other columns.
    """

    settings = ROCKSDB_STATE_STORE_CONF

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._points = RunningTotalsTable(
            spark, f"{folder}/points", TRAINING_POINT_SCHEMA, POINT_COLUMNS
        )
        self._fits = SnapshotTable(
            spark, f"{folder}/fit", f"{MAIN_ESTIMATES_SCHEMA}, r2 double"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        films_df = filter_complete_films(stream_df)
        other_columns_json = F.to_json(F.struct(*films_df.drop(*POINT_COLUMNS).columns))
        digest = F.unhex(F.sha2(other_columns_json, 256)).alias("digest")
        return deduplicate_stream(films_df.select(*POINT_COLUMNS, digest)).drop(
            "digest"
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._points.add(batch_df.withColumn("n", F.lit(1)), batch_id)
        self._fits.write(self._refit(), batch_id)

    def result(self) -> DataFrame:
        return self._fits.read() if self._fits.batches() else self._refit()

    def _refit(self) -> DataFrame:
        fit = fit_main_model(drop_outliers(self._points.read(), "length", weight="n"))
        return create_local_df(
            self.spark, [(fit.n, *fit.estimates, fit.r2)], self._fits.schema
        )
