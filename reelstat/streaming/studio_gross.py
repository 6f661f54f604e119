"""Incremental aggregation of gross per studio from a feed of film inserts and updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.money import money_as_decimal
from reelstat.operators.versions import get_latest_versions
from reelstat.plans.feed import FILM_KEY, FILM_VERSION, filter_valid_messages
from reelstat.scratch import cached
from reelstat.sources.batch_tables import RunningTotalsTable
from reelstat.sources.merge_table import MergeTable
from reelstat.streaming.job import StreamJob

FILM_GROSS_SCHEMA = (
    "title string, year int, sent_at timestamp_ntz, message_id bigint, studio string,"
    " gross decimal(18,2)"
)
STUDIO_TOTAL_SCHEMA = (
    "studio string, films bigint, films_with_gross bigint, gross decimal(38,2)"
)


class StudioGrossJob(StreamJob):
    """Maintains studio totals by retracting an updated film's old gross and adding its new one.

    A batch shuffles only the films it contains, and a small batch reads only the matching row
    groups. Totals are committed before the per-film values, so a retried batch either finds its
    totals already committed or can still compute them from the old values.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._totals = RunningTotalsTable(
            spark, f"{folder}/totals", STUDIO_TOTAL_SCHEMA, ["studio"]
        )
        self._figures = MergeTable(
            spark, f"{folder}/figures", FILM_GROSS_SCHEMA, FILM_KEY, FILM_VERSION
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        gross = money_as_decimal("worldwide_gross").alias("gross")
        return filter_valid_messages(stream_df).select(
            *FILM_KEY, *FILM_VERSION, "studio", gross
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            get_latest_versions(batch_df, FILM_KEY, FILM_VERSION)
        ) as updates_df:
            with cached(self._figures.current_versions(updates_df)) as before_df:
                after_df = get_latest_versions(
                    before_df.unionByName(updates_df), FILM_KEY, FILM_VERSION
                )
                self._totals.add(
                    _entries(before_df, -1).union(_entries(after_df, 1)), batch_id
                )
            self._figures.merge(updates_df)

    def result(self) -> DataFrame:
        totals_df = self._totals.read().filter(F.col("films") > 0)
        return totals_df.select(
            "studio",
            F.col("films").alias("film_count"),
            F.when(F.col("films_with_gross") > 0, F.col("gross")).alias(
                "total_gross_usd"
            ),
        )


def _entries(film_gross_df: DataFrame, sign: int) -> DataFrame:
    return film_gross_df.select(
        "studio",
        F.lit(sign).alias("films"),
        (F.isnotnull("gross").cast("int") * sign).alias("films_with_gross"),
        (F.col("gross") * sign).alias("gross"),
    )
