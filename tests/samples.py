"""Small edge-case test datasets. All films, studios and malformed lines are synthetic."""

import csv
import io
import random
from collections import namedtuple
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelstat.frames import create_local_df
from reelstat.schema import (
    CSV_LINE_SCHEMA,
    FEED_SCHEMA,
    FILM_COLUMNS,
    FILM_SCHEMA,
    STUDIO_SCHEMA,
)

Film = namedtuple(
    "Film",
    FILM_COLUMNS,
    defaults=[
        "Drama",
        "None",
        "None",
        7.0,
        110,
        1,
        "PG",
        "Alder",
        "Untitled",
        "$1,000",
        2000,
    ],
)

STUDIOS = [
    ("Alder", "Northport", 1920, "Holt"),
    ("Birch", "Northport", 1910, "Holt"),
    ("Cédre", "Southmoor", 1950, "Weald"),
    ("CÉDRE", "Southmoor", 1940, "Weald"),
    ("Quiet", "Eastfen", 1960, "Fenland"),
    ("Idle", "Northport", 1890, "Holt"),
]

CSV_HEADER = (
    "Main_Genre,Genre_2,Genre_3,imdb_rating,length,rank_in_year,rating,studio,title,"
    "worldwide_gross,year"
)

EDGE_CASE_GROSS_VALUES = [
    *(
        "$12,345.675",
        " $ 1,000 ",
        "1.25E+08",
        "$0",
        "-$5,000.005",
        "+7",
        ".5",
        "5.",
        "1e999",
    ),
    *(
        "$99,999,999,999,999,999",
        "$12.5M",
        "($1,234)",
        "€5",
        "1\xa0000",
        "NaN",
        "5F",
        "",
        None,
    ),
]


def make_films_df(spark, films):
    return create_local_df(spark, films, FILM_SCHEMA)


def make_feed_df(spark, messages):
    return create_local_df(spark, messages, FEED_SCHEMA)


def make_message(message_id, sent_day, film, received_day=None):
    """Build a feed row sent ``sent_day`` days after the feed starts, with no delay by default."""
    feed_start = datetime(2026, 9, 1, 23, 30)
    sent_at = None if sent_day is None else feed_start + timedelta(days=sent_day)
    return (
        message_id,
        sent_at,
        feed_start + timedelta(days=received_day or sent_day or 0),
        *film,
    )


def csv_line(film, quoting=csv.QUOTE_MINIMAL, missing=""):
    buffer = io.StringIO()
    fields = [missing if value is None else value for value in film]
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def generate_random_films(count, seed):
    rng = random.Random(seed)

    def maybe_edge_case(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else default

    films = []
    for _ in range(count):
        length = rng.randint(85, 150)
        rank = rng.randint(1, 10)
        genres = rng.choices(
            ["Action", "Comedy", "Drama", "Sci-Fi", "Thriller", "War"], k=3
        )
        films.append(
            Film(
                maybe_edge_case(genres[0], "action", "Comedy ", "", None),
                maybe_edge_case(genres[1], "", None, "None", " "),
                rng.choice([genres[2], "", None, "None"]),
                maybe_edge_case(
                    round(6 + length / 100 - rank / 10 + rng.gauss(0, 0.6), 1),
                    0.0,
                    None,
                ),
                maybe_edge_case(length, -1, 0, 20, 260, 7200, None),
                maybe_edge_case(rank, 0, None),
                maybe_edge_case(
                    rng.choice(["G", "PG", "R"]), "", " ", None, "Not Rated"
                ),
                maybe_edge_case(
                    rng.choice(["Alder", "Alder", "Birch", "Cédre", "Zed"]),
                    " cédre",
                    "",
                    None,
                ),
                maybe_edge_case(
                    f"Film {rng.randint(1, 40)}",
                    'A, "B" \\',
                    " 🎬",
                    "\uffee",
                    "NA",
                    "",
                    None,
                ),
                maybe_edge_case(
                    f"${round(rng.lognormvariate(17, 1)):,}", *EDGE_CASE_GROSS_VALUES
                ),
                maybe_edge_case(
                    rng.randint(2008, 2020),
                    1900,
                    1974,
                    1975,
                    1979,
                    2024,
                    2025,
                    -3,
                    None,
                ),
            )
        )
    return films


def make_edge_case_films():
    films = generate_random_films(500, seed=1)
    return [
        *films,
        *films[:20],
        *[Film(title="Many copies")] * 250,
        *(
            Film(genre_2=blank, rating=blank, title="Blanks")
            for blank in ("", None, None)
        ),
        Film(rating="Not Rated", title="Blanks"),
        Film(title="x" * 4000, imdb_rating=9.1234567),
        Film(studio="Quiet", imdb_rating=None, worldwide_gross="unknown", year=1990),
        Film(main_genre="Opera", imdb_rating=None),
        *[Film(*[None] * 11)] * 2,
    ]


def make_edge_case_feed():
    rng = random.Random(2)
    films = [
        *generate_random_films(300, seed=3),
        Film(title="Many copies"),
        Film(main_genre="Opera"),
    ]
    messages = [
        make_message(
            message_id, rng.choice([None, *range(12)]), film, rng.randint(1, 20)
        )
        for message_id, film in enumerate(films + films[:30])
    ]
    return messages + messages[::7]


def make_edge_case_csv_lines():
    valid_line = csv_line(Film())
    edge_case_lines = [
        *("", " ", ",,,,,,,,,,", "Action,Drama", valid_line + ",extra", CSV_HEADER),
        *(
            valid_line.replace("Untitled", title)
            for title in ('"open', 'a"b', '"a"b"', '"a" ', '""', '""""')
        ),
        *(
            valid_line.replace("7.0", rating)
            for rating in ('"7,4"', "NA", '"NA"', " 7.5 ", "1e1", "1e999", "7d")
        ),
        *(
            valid_line.replace("110", length)
            for length in ("128 min", "+0128", "3.5", " ", "\t9", "2147483648")
        ),
        *(csv_line(Film(title="🎬" * size)) for size in (255, 256)),
        csv_line(Film(rating="r" * 51, title="t" * 300)),
        csv_line(Film(main_genre="g" * 101, year="TBD")),
    ]
    lines_by_file = {
        1: ["\ufeff" + CSV_HEADER, *map(csv_line, generate_random_films(200, seed=4))],
        2: [CSV_HEADER, *edge_case_lines, valid_line, valid_line],
        5: [
            csv_line(CSV_HEADER.split(","), csv.QUOTE_ALL),
            *(
                csv_line(film, csv.QUOTE_NONNUMERIC, "NA")
                for film in generate_random_films(60, seed=5)
            ),
        ],
        7: [CSV_HEADER],
        8: [valid_line, valid_line],
        9: ["Main_Genre,Genre_2", "Drama,,"],
    }
    return [
        (file_id, line_no, line)
        for file_id, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ][::-1]


def write_table(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_csv(path, *lines, newline="\n"):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes("".join(line + newline for line in lines).encode())


def write_data_folder(folder, films=(), studios=(), feed=(), csv_lines=()):
    write_table(folder / "films.parquet", films, FILM_SCHEMA)
    write_table(folder / "studio_lookup.parquet", studios, STUDIO_SCHEMA)
    write_table(folder / "film_feed.parquet", feed, FEED_SCHEMA)
    write_table(folder / "film_csv_lines.parquet", csv_lines, CSV_LINE_SCHEMA)
    return str(folder)
