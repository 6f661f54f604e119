"""Iterative IQR outlier trimming, repeated until no outliers remain.

After any round, a column's remaining values form a contiguous range in sort order. The distinct
values are therefore counted, sorted and materialized once, each with its first and last rank. A
round then reads the four values around its quartiles and counts the outliers, while Parquet
statistics let it skip the rest of the table.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.frames import create_local_df
from reelstat.operators.outliers import IQR_MULTIPLIER, QUARTILES
from reelstat.operators.ranking import running_totals
from reelstat.scratch import staged

ROUND_SCHEMA = (
    "measure string, round_no int, n bigint, q1 double, q3 double, removed bigint"
)


@dataclass(frozen=True)
class _SortedRange:
    """The ``n`` remaining values of a column, starting at rank ``first`` in sort order."""

    first: int
    n: int

    def quartile_places(self) -> list[float]:
        return [self.first + (self.n - 1) * p for p in QUARTILES]


def trim_outliers_iteratively(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim each column independently and report every round, including the final no-op round."""
    value_array = F.array(*(F.col(column).cast("double") for column in columns))
    values = df.select(F.posexplode(value_array).alias("measure", "value")).dropna()
    counts = staged(values.groupBy("measure", "value").count())
    cumulative = running_totals(counts, ["measure"], [F.asc("value")], "count", "last")
    ranked = staged(cumulative.withColumn("first", F.col("last") - F.col("count") + 1))
    sizes = ranked.groupBy("measure").sum("count").collect()
    ranges = {measure: _SortedRange(1, n) for measure, n in sizes}

    rounds = []
    for round_no in count(1):
        if not ranges:
            break
        quartiles = _compute_quartiles(ranked, ranges)
        outlier_counts = _count_outliers(ranked, ranges, quartiles)
        for measure, rank_range in ranges.items():
            removed = sum(outlier_counts.get(measure, ()))
            rounds.append(
                (columns[measure], round_no, rank_range.n, *quartiles[measure], removed)
            )
        ranges = {
            measure: _SortedRange(
                ranges[measure].first + n_below, ranges[measure].n - n_below - n_above
            )
            for measure, (n_below, n_above) in outlier_counts.items()
        }
    return create_local_df(df.sparkSession, sorted(rounds), ROUND_SCHEMA)


def _compute_quartiles(
    ranked: DataFrame, ranges: Mapping[int, _SortedRange]
) -> dict[int, list[float]]:
    is_near_quartile = _any_of(
        _overlaps_rank_range(measure, math.floor(rank), math.ceil(rank))
        for measure, rank_range in ranges.items()
        for rank in rank_range.quartile_places()
    )
    rows = ranked.filter(is_near_quartile).collect()

    def get_value(measure: int, rank: int) -> float:
        return next(
            r.value for r in rows if r.measure == measure and r.first <= rank <= r.last
        )

    def interpolate(measure: int, rank: float) -> float:
        lower = get_value(measure, math.floor(rank))
        upper = get_value(measure, math.ceil(rank))
        return lower + (upper - lower) * (rank % 1)

    return {
        m: [interpolate(m, rank) for rank in rank_range.quartile_places()]
        for m, rank_range in ranges.items()
    }


def _count_outliers(
    ranked: DataFrame,
    ranges: Mapping[int, _SortedRange],
    quartiles: Mapping[int, list[float]],
) -> dict[int, tuple[int, int]]:
    """Count the values below and above the IQR fences for each column that has outliers."""
    low_conditions, high_conditions = [], []
    for measure, rank_range in ranges.items():
        q1, q3 = quartiles[measure]
        margin = (q3 - q1) * IQR_MULTIPLIER
        in_range = _overlaps_rank_range(
            measure, rank_range.first, rank_range.first + rank_range.n - 1
        )
        low_conditions.append(in_range & (F.col("value") < q1 - margin))
        high_conditions.append(in_range & (F.col("value") > q3 + margin))
    is_below = _any_of(low_conditions)
    is_above = _any_of(high_conditions)
    count_exprs = (
        F.sum(F.when(condition, F.col("count")).otherwise(0))
        for condition in (is_below, is_above)
    )
    counts = (
        ranked.filter(is_below | is_above)
        .groupBy("measure")
        .agg(*count_exprs)
        .collect()
    )
    return {measure: (n_below, n_above) for measure, n_below, n_above in counts}


def _overlaps_rank_range(measure: int, first: int, last: int) -> Column:
    return (
        (F.col("measure") == measure)
        & (F.col("last") >= first)
        & (F.col("first") <= last)
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)
