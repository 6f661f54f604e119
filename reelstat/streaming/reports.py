"""Streaming jobs that update reports incrementally. Per-batch cost does not grow with history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.frames import create_local_df
from reelstat.operators.ranking import ranking_order, top_n_per_group
from reelstat.plans import rankings, studios
from reelstat.plans.rankings import (
    DEFAULT_TOP_N,
    TOTAL_RATING,
    YEARLY_RANK,
    yearly_ranking_order,
)
from reelstat.sources.batch_tables import SnapshotTable
from reelstat.streaming.job import StatefulJob, StreamJob

# Number of entries in each yearly leaderboard.
LEADERBOARD_SIZES = {"studio": DEFAULT_TOP_N, "main_genre": 1}
LEADERBOARD_SCHEMA = (
    f"board string, year int, {YEARLY_RANK} bigint, name string, {TOTAL_RATING} double"
)


class TopFilmsJob(StreamJob):
    """Maintains the top-rated films per year.

    A film that drops out of the ranking can never re-enter it, so the stored ranking is the only
    state needed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._ranking = SnapshotTable(
            spark, f"{folder}/top_films", rankings.FILM_RANKING_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            *(name for name in self._ranking.schema.names if name != YEARLY_RANK)
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = self._ranking.read().drop(YEARLY_RANK).unionByName(batch_df)
        self._ranking.write(rankings.get_top_films_per_year(candidates_df), batch_id)

    def result(self) -> DataFrame:
        return self._ranking.read().orderBy(*yearly_ranking_order())


class YearlyLeadersJob(StatefulJob):
    """Maintains the top studios and genre per year. State is one exact sum per year and name."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._leaders = SnapshotTable(
            spark, f"{folder}/yearly_leaders", LEADERBOARD_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        unpivoted_df = stream_df.unpivot(
            ["year", "imdb_rating"], list(LEADERBOARD_SIZES), "board", "name"
        )
        return rankings.sum_ratings(unpivoted_df, "board", "name")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        order = ranking_order(TOTAL_RATING, "name")
        max_size = max(LEADERBOARD_SIZES.values())
        ranked_df = top_n_per_group(
            batch_df, ["board", "year"], order, max_size, YEARLY_RANK
        )
        size_by_board = F.map_from_arrays(
            F.lit(list(LEADERBOARD_SIZES)), F.lit(list(LEADERBOARD_SIZES.values()))
        )
        self._leaders.write(
            ranked_df.filter(F.col(YEARLY_RANK) <= size_by_board[F.col("board")]),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._leaders.read().orderBy("board", *yearly_ranking_order())


class HeadquartersSummaryJob(StatefulJob):
    """Maintains the rating summary by studio headquarters.

    State is kept per studio, including studios missing from the lookup table. Restarting the job
    with a corrected lookup table therefore applies the correction to all earlier films as well.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, studios_df: DataFrame):
        super().__init__(spark, folder)
        self._studio_list = studios_df
        self._summary = SnapshotTable(
            spark, f"{folder}/summary", studios.HEADQUARTERS_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return studios.studio_ratings(stream_df)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        # Rebind the batch to the job's session. It belongs to the stream's own session, and a SQL
        # query can only see one session's tables.
        ratings_df = create_local_df(self.spark, [], batch_df.schema).unionByName(
            batch_df
        )
        self._summary.write(
            studios.aggregate_ratings_by_headquarters(ratings_df, self._studio_list),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._summary.read().orderBy(*ranking_order("total_films", "studio_hq"))
