"""DuckDB SQL expressions and CTEs shared by multiple queries."""

from reelstat.schema import FILM_COLUMNS

FILM_FIELDS = ", ".join(FILM_COLUMNS)

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
FLOAT_PATTERN = rf"{DECIMAL_PATTERN}([eE][+-]?[0-9]+)?"

STRIPPED_GROSS = "regexp_replace(worldwide_gross, '[$, ]', '', 'g')"

EXACT_GROSS = f"""
CASE WHEN regexp_full_match({STRIPPED_GROSS}, '{DECIMAL_PATTERN}')
     THEN TRY_CAST({STRIPPED_GROSS} AS DECIMAL(18, 2)) END"""

NUMERIC_GROSS = f"""
CASE WHEN regexp_full_match({STRIPPED_GROSS}, '{FLOAT_PATTERN}')
      AND isfinite(TRY_CAST({STRIPPED_GROSS} AS DOUBLE))
     THEN TRY_CAST({STRIPPED_GROSS} AS DOUBLE) END"""

RATING_SUM = "sum(imdb_rating::DECIMAL(28, 6))"

FILLED_FIELDS = """
main_genre, coalesce(nullif(genre_2, ''), 'None') AS genre_2,
coalesce(nullif(genre_3, ''), 'None') AS genre_3, imdb_rating, length, rank_in_year,
coalesce(nullif(rating, ''), 'Not Rated') AS rating, studio, title, worldwide_gross, year"""

PERIOD_NO = (
    "CASE WHEN year BETWEEN 1975 AND 2024 THEN ((year - 1975) // 5 + 1)::INT END"
)
PERIOD_LABEL = """
CASE WHEN year BETWEEN 1975 AND 2024 THEN (year - year % 5) || '-' || (year - year % 5 + 4) END"""

# Reads films. Defines distinct_films, length_fences and clean.
CLEAN_CTE = f"""
distinct_films AS (
    SELECT DISTINCT {FILLED_FIELDS} FROM films WHERE imdb_rating IS NOT NULL AND length IS NOT NULL
), length_fences AS (
    SELECT quantile_cont(length::DOUBLE, 0.25) AS q1, quantile_cont(length::DOUBLE, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM distinct_films
), clean AS (
    SELECT *, {NUMERIC_GROSS} AS worldwide_gross_numeric FROM distinct_films
    WHERE length BETWEEN (SELECT lower_fence FROM length_fences)
                     AND (SELECT upper_fence FROM length_fences)
)"""

MAIN_PREDICTION = """
(SELECT intercept FROM main_model) + (SELECT slope_length FROM main_model) * length
+ (SELECT slope_rank_in_year FROM main_model) * rank_in_year"""

# Reads films. Extends CLEAN_CTE with main_model (assumes a unique fit) and fitted (scored films).
MAIN_MODEL_CTE = f"""{CLEAN_CTE}, main_moments AS (
    SELECT count(*) AS n, avg(length) AS u, avg(rank_in_year) AS v, avg(imdb_rating) AS y,
           var_pop(length) AS uu, var_pop(rank_in_year) AS vv, var_pop(imdb_rating) AS yy,
           covar_pop(length, rank_in_year) AS uv, covar_pop(length, imdb_rating) AS uy,
           covar_pop(rank_in_year, imdb_rating) AS vy
    FROM clean WHERE rank_in_year IS NOT NULL
), main_model AS (
    SELECT n, (uy * vv - vy * uv) / (uu * vv - uv * uv) AS slope_length,
           (vy * uu - uy * uv) / (uu * vv - uv * uv) AS slope_rank_in_year,
           y - slope_length * u - slope_rank_in_year * v AS intercept,
           (slope_length * uy + slope_rank_in_year * vy) / yy AS r2
    FROM main_moments
), fitted AS (
    SELECT *, imdb_rating - predicted_rating AS residual
    FROM (SELECT *, {MAIN_PREDICTION} AS predicted_rating FROM clean)
    WHERE rank_in_year IS NOT NULL
)"""

MAE = "avg(abs(residual)) AS mae"
RMSE = "sqrt(avg(residual * residual)) AS rmse"
WITHIN_HALF = "100 * avg((abs(residual) <= 0.5)::INT) AS within_half"
WITHIN_ONE = "100 * avg((abs(residual) <= 1)::INT) AS within_one"

# Reads clean. Defines rating_correlations.
RATING_CORRELATIONS_CTE = """
rating_correlations AS (
    SELECT position, predictor, count(x) AS n, nullif(corr(x, imdb_rating), 'NaN') AS r
    FROM (
        SELECT unnest([1, 2, 3, 4]) AS position, imdb_rating,
               unnest(['length', 'year', 'worldwide_gross_numeric', 'rank_in_year']) AS predictor,
               unnest([length, year, worldwide_gross_numeric, rank_in_year]) AS x
        FROM clean
    )
    GROUP BY ALL
)"""

# Reads film_feed. Defines winners (the latest message for each film).
LATEST_MESSAGES_CTE = """
winners AS (
    SELECT * FROM film_feed WHERE title <> '' AND year IS NOT NULL AND sent_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title, year ORDER BY sent_at DESC, message_id DESC) = 1
)"""

# Reads film_csv_lines. Defines split_lines (the unquoted fields and their numeric casts).
SPLIT_LINES_CTE = f"""
split_lines AS (
    SELECT *,
           [CASE WHEN regexp_full_match(f, ' *[+-]?[0-9]+ *') THEN TRY_CAST(f AS INT) END
            FOR f IN fields] AS ints,
           [CASE WHEN regexp_full_match(f, ' *{FLOAT_PATTERN} *') AND isfinite(TRY_CAST(f AS DOUBLE))
                 THEN TRY_CAST(f AS DOUBLE) END FOR f IN fields] AS doubles
    FROM (
        SELECT *, CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN [
            CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)
        ] END AS fields
        FROM film_csv_lines
    )
)"""

# Reads film_csv_lines. Defines checked_lines and loaded (the rows accepted by the bulk load).
BULK_LOADED_CTE = f"""{SPLIT_LINES_CTE}, checked_lines AS (
    SELECT *,
           CASE WHEN fields[4] <> '' AND doubles[4] IS NULL THEN 'imdb_rating'
                WHEN fields[5] <> '' AND ints[5] IS NULL THEN 'length'
                WHEN fields[6] <> '' AND ints[6] IS NULL THEN 'rank_in_year'
                WHEN fields[11] <> '' AND ints[11] IS NULL THEN 'year' END AS bad_number,
           CASE WHEN length(fields[1]) > 100 THEN 'main_genre'
                WHEN length(fields[2]) > 100 THEN 'genre_2'
                WHEN length(fields[3]) > 100 THEN 'genre_3'
                WHEN length(fields[7]) > 50 THEN 'rating'
                WHEN length(fields[8]) > 255 THEN 'studio'
                WHEN length(fields[9]) > 255 THEN 'title'
                WHEN length(fields[10]) > 100 THEN 'worldwide_gross' END AS too_long,
           CASE WHEN fields IS NULL THEN 'quoting' WHEN len(fields) <> 11 THEN 'field_count'
                WHEN bad_number IS NOT NULL THEN 'bad_number'
                WHEN too_long IS NOT NULL THEN 'too_long' END AS reason
    FROM split_lines WHERE line_no > 1
), loaded ({FILM_FIELDS}) AS (
    SELECT nullif(fields[1], ''), nullif(fields[2], ''), nullif(fields[3], ''), doubles[4], ints[5],
           ints[6], nullif(fields[7], ''), nullif(fields[8], ''), nullif(fields[9], ''),
           nullif(fields[10], ''), ints[11]
    FROM checked_lines WHERE reason IS NULL
)"""

# Reads film_csv_lines. Defines imported (the rows accepted by the lenient import).
IMPORTED_CTE = f"""{SPLIT_LINES_CTE}, imported ({FILM_FIELDS}) AS (
    SELECT texts[1], texts[2], texts[3], doubles[4], ints[5], ints[6], texts[7], texts[8], texts[9],
           texts[10], ints[11]
    FROM (
        SELECT *, [nullif(coalesce(fields[i], ''), 'NA') FOR i IN range(1, 12)] AS texts
        FROM split_lines WHERE line_no > 1 AND line_text <> '' AND len(fields) <= 11
    )
    WHERE (coalesce(texts[4], '') = '' OR doubles[4] IS NOT NULL)
      AND (coalesce(texts[5], '') = '' OR ints[5] IS NOT NULL)
      AND (coalesce(texts[6], '') = '' OR ints[6] IS NOT NULL)
      AND (coalesce(texts[11], '') = '' OR ints[11] IS NOT NULL)
)"""
