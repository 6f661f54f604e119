"""Quantiles and outliers of rating, length and gross."""

from pyspark.sql import DataFrame, SparkSession

from reelstat.plans import distributions
from reelstat.plans.cleaning import GROSS, stage_clean_films
from reelstat.queries.sql_parts import CLEAN_CTE, NUMERIC_GROSS
from reelstat.sources.tables import read_films

_MEASURES_CTE = f"""
measures AS (
    SELECT unnest(['imdb_rating', 'length', 'gross']) AS measure,
           unnest([imdb_rating, length, {NUMERIC_GROSS}]) AS x
    FROM films
)"""


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's exact quartiles, IQR fences and outlier count on either side."""
    return distributions.compute_iqr_fences(read_films(spark, data_dir))


IQR_FENCES_SQL = f"""
WITH {_MEASURES_CTE}, fences AS (
    SELECT measure, count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
           q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower_fence, q3 + 1.5 * iqr AS upper_fence
    FROM measures GROUP BY measure
)
SELECT fences.*, count(*) FILTER (lower_fence - x > 1e-6) AS n_below,
       count(*) FILTER (x - upper_fence > 1e-6) AS n_above
FROM fences JOIN measures USING (measure)
GROUP BY ALL
"""


def quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, quartiles and 1st and 99th percentiles of each measure."""
    return distributions.compute_exact_percentiles(read_films(spark, data_dir))


QUANTILES_SQL = f"""
WITH {_MEASURES_CTE}
SELECT measure, unnest([1, 25, 50, 75, 99]) AS percentile, count(x) AS n,
       unnest(quantile_cont(x, [0.01, 0.25, 0.5, 0.75, 0.99])) AS value
FROM measures GROUP BY measure
"""


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, quartiles and tail percentiles of each measure in a single pass."""
    return distributions.compute_approx_percentiles(read_films(spark, data_dir))


def approx_gross_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate IQR fences on gross per studio and report the outliers."""
    return distributions.compute_studio_gross_fences(read_films(spark, data_dir))


def gross_outliers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned films whose gross is outside the IQR fences for their release year."""
    clean_df = stage_clean_films(
        read_films(spark, data_dir), "year", "title", "studio", GROSS
    )
    return distributions.find_yearly_gross_outliers(clean_df)


GROSS_OUTLIERS_PER_YEAR_SQL = f"""
WITH {CLEAN_CTE}, priced AS (
    SELECT year, title, studio, worldwide_gross_numeric AS gross FROM clean
), fences AS (
    SELECT year, quantile_cont(gross, 0.25) AS q1, quantile_cont(gross, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM priced GROUP BY year
)
SELECT priced.*, if(gross < low, 'low', 'high') AS side, if(gross < low, low, high) AS fence
FROM priced JOIN fences USING (year)
WHERE gross < low OR gross > high
"""


def iterated_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively trim length and gross outliers until none remain, reporting each iteration."""
    return distributions.summarize_outlier_trimming(read_films(spark, data_dir))
