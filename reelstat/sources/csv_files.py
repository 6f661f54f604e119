"""CSV ingestion that accounts for every input line.

Spark's CSV source drops empty lines, repairs malformed quotes and does not expose line numbers. In
multiline mode it also reads each file in a single task. Files are therefore read with the text
source, which can split even one large file across many tasks, and ``parse_lines`` applies the
declared schema.
"""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators.joins import join_lookup, estimate_size_bytes
from reelstat.operators.ranking import compute_slice_offsets
from reelstat.scratch import cached, checkpoint_eagerly, staged, stage_partitioned_by
from reelstat.session import unless_configured
from reelstat.sources.continued_lines import cut_records, join_in_place, uncut_records
from reelstat.sources.csv_records import PLAIN_CSV, CsvFormat, CsvRules, parse_lines
from reelstat.sources.line_archive import archived_file_id, archived_line_no
from reelstat.sources.paths import escape_glob, get_total_bytes

REJECT_SCHEMA = (
    "source_file string, file_id bigint, line_no bigint, reason string, bad_column string,"
    " line_text string"
)

# Opening a file is cheap compared with parsing it. At Spark's default of 4 MB, many small files
# inflate the target partition size until the largest files all land in the same task.
SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}

# Limits on how much input a load parses and caches on the executors at a time.
GROUP_BYTES_SETTING = "spark.reelstat.load.maxBytesPerGroup"
DEFAULT_GROUP_BYTES = 256 << 30
MAX_FILES_PER_GROUP = 10_000


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the URI and size of every non-empty file under ``path`` without reading its content."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files_df.select(F.col("_metadata.file_path").alias("source_file"), "length")


def iter_file_groups(
    files_df: DataFrame, max_files: int = MAX_FILES_PER_GROUP
) -> Iterator[list[str]]:
    """Yield sorted URIs from ``list_files`` in groups that end at the byte or file count limit.

    The listing is checkpointed before the first group, then fetched one partition at a time.
    """
    group = []
    group_bytes = 0
    max_bytes = _get_max_group_bytes(files_df.sparkSession)
    for uri, file_bytes in checkpoint_eagerly(
        files_df.orderBy("source_file")
    ).toLocalIterator():
        group.append(uri)
        group_bytes += file_bytes
        if group_bytes >= max_bytes or len(group) == max_files:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group


def read_lines(
    spark: SparkSession, path: str, csv_format: CsvFormat = PLAIN_CSV
) -> DataFrame:
    """Read the lines of all files under ``path``, which may be a directory, file or glob."""
    reader = spark.read.options(**csv_format.line_options())
    return with_source_metadata(reader.text(path, recursiveFileLookup=True))


def read_listed_lines(
    spark: SparkSession, source_files: Sequence[str], csv_format: CsvFormat = PLAIN_CSV
) -> DataFrame:
    """Read the lines of a subset of the files returned by ``list_files``."""
    patterns = [escape_glob(unquote(uri)) for uri in source_files]
    return with_source_metadata(
        spark.read.options(**csv_format.line_options()).text(patterns)
    )


def read_line_groups(
    spark: SparkSession, path: str, csv_format: CsvFormat = PLAIN_CSV
) -> Iterator[DataFrame]:
    """Like ``read_lines``, but in one or more size-bounded groups. Fails fast on an invalid path."""
    if get_total_bytes(spark, path) <= _get_max_group_bytes(spark):
        return iter([read_lines(spark, path, csv_format)])
    groups = iter_file_groups(list_files(spark, path))
    return (read_listed_lines(spark, group, csv_format) for group in groups)


def with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Select ``source_file``, ``split_start`` and ``line_text`` from a batch or streaming source."""
    return text_df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def number_lines(lines_df: DataFrame, offsets_df: DataFrame | None = None) -> DataFrame:
    """Add a 1-based ``line_no`` within each file to the output of ``read_lines``.

    Lines are staged and counted unless ``offsets_df`` is given from a scan of the same splits.
    """
    indexed_df = _with_monotonic_id(lines_df)
    if offsets_df is None:
        indexed_df = staged(indexed_df)
        offsets_df = checkpoint_eagerly(_compute_split_offsets(indexed_df))
    return _with_line_no(indexed_df, offsets_df).select(*lines_df.columns, "line_no")


class ValidatedLines:
    """Parsed CSV data lines, separated into valid records and rejects."""

    def __init__(self, parsed_df: DataFrame, rules: CsvRules):
        self._parsed = parsed_df
        self._is_data = F.col("line_no") >= rules.csv_format.first_row
        data_df = parsed_df.filter(self._is_data)
        self._lines = (
            data_df.filter(~F.col("_is_empty")) if rules.skip_empty_lines else data_df
        )
        self._columns = rules.schema.names

    def records(self) -> DataFrame:
        """Return the typed columns and ``source_file`` of every valid line."""
        return self._lines.filter("reason IS NULL").select(
            *self._columns, "source_file"
        )

    def rejects(self) -> DataFrame:
        """Return the rejected lines, conforming to ``REJECT_SCHEMA``.

        Restored files use their archived ``file_id`` and line numbers; other files have a null ID.
        """
        source_file = F.col("source_file")
        return self._lines.filter("reason IS NOT NULL").select(
            source_file,
            archived_file_id(source_file).alias("file_id"),
            archived_line_no(source_file, F.col("line_no")).alias("line_no"),
            "reason",
            "bad_column",
            "line_text",
        )

    def line_counts(self) -> DataFrame:
        """Count the ``data_lines`` in each ``source_file``, excluding the header."""
        by_file = self._parsed.groupBy("source_file")
        return by_file.agg(F.count_if(self._is_data).alias("data_lines"))


@contextmanager
def check_lines(lines_df: DataFrame, rules: CsvRules) -> Iterator[ValidatedLines]:
    """Parse and validate ``read_lines`` output once, for reuse by all writes in the ``with`` block.

    Lines before the format's first row are skipped regardless of content. A multiline record takes
    the line number of its first line.
    """
    csv_format = rules.csv_format
    with unless_configured(lines_df.sparkSession, SPLIT_SETTINGS):
        if csv_format.multiline:
            yield ValidatedLines(_parse_multiline_records(lines_df, rules), rules)
        elif csv_format.is_utf16:
            with _pin_file_splits(lines_df.sparkSession):
                numbered_df = _decode_and_number_utf16(lines_df, csv_format)
                with cached(
                    _parsed(_strip_bom_and_cr(numbered_df), rules)
                ) as parsed_df:
                    yield ValidatedLines(parsed_df, rules)
        else:
            parsed_df = _parsed(
                _decode_lines(_with_monotonic_id(lines_df), csv_format), rules
            )
            with cached(parsed_df), cached(
                _compute_split_offsets(parsed_df)
            ) as offsets_df:
                yield ValidatedLines(
                    _with_line_no(
                        parsed_df, offsets_df, estimate_size_bytes(offsets_df)
                    ),
                    rules,
                )


def _get_max_group_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(GROUP_BYTES_SETTING, str(DEFAULT_GROUP_BYTES)))


def _parsed(lines_df: DataFrame, rules: CsvRules) -> DataFrame:
    text = F.col("line_text")
    diagnostic_columns = {
        "_is_empty": text == "",
        "line_text": F.when(F.isnotnull("reason"), text),
    }
    return parse_lines(lines_df, rules).withColumns(diagnostic_columns)


def _decode_lines(lines_df: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Decode the raw bytes that the text source passes through. Invalid bytes become U+FFFD."""
    if csv_format.encoding == PLAIN_CSV.encoding:
        return lines_df
    with unless_configured(
        lines_df.sparkSession, {"spark.sql.legacy.codingErrorAction": "true"}
    ):
        raw_bytes = F.col("line_text").cast("binary")
        return lines_df.withColumn(
            "line_text", F.decode(raw_bytes, csv_format.encoding)
        )


def _pin_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Make every scan of the same files within the context assign the same splits to each task."""
    # The default depends on the executor count, so two scans could split a file differently.
    settings = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    return unless_configured(spark, settings)


def _is_torn() -> Column:
    # In UTF-16, line feed bytes can straddle two other characters, causing a false line break.
    # Such a fragment has an odd byte length.
    return F.octet_length("line_text") % 2 == 1


def _decode_and_number_utf16(lines_df: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Decode and number UTF-16 lines. One scan both counts lines and detects false line breaks."""
    flagged_df = _with_monotonic_id(lines_df).withColumn("_is_torn", _is_torn())
    offsets_df = checkpoint_eagerly(_compute_split_offsets(flagged_df, "_is_torn"))
    has_fragments = not offsets_df.filter("_is_torn").isEmpty()
    # Reassembling fragments reduces the line count, so the offsets must be recomputed.
    return number_lines(
        _reassemble_lines(lines_df, csv_format, has_fragments),
        None if has_fragments else offsets_df,
    )


def _reassemble_lines(
    lines_df: DataFrame, csv_format: CsvFormat, has_fragments: bool
) -> DataFrame:
    """Merge any line fragments and decode, keeping each split in one partition and in order."""
    if has_fragments:
        line_feed = "\n".encode(csv_format.encoding)
        merged_df = staged(join_in_place(lines_df, _is_torn(), line_feed))
        reassembled_df = uncut_records(merged_df).unionByName(
            cut_records(merged_df, line_feed)
        )
        repartitioned_df = reassembled_df.repartition("source_file", "split_start")
        lines_df = repartitioned_df.sortWithinPartitions("source_file", "line_no").drop(
            "line_no"
        )
    return _decode_lines(lines_df, csv_format)


def _parse_multiline_records(lines_df: DataFrame, rules: CsvRules) -> DataFrame:
    """Number and parse the records of files whose quoted fields may span multiple lines."""
    text = F.col("line_text")
    has_odd_quotes = (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    ) % 2 == 1
    with _pin_file_splits(lines_df.sparkSession):
        has_fragments = (
            rules.csv_format.is_utf16 and not lines_df.filter(_is_torn()).isEmpty()
        )
        decoded_df = _reassemble_lines(lines_df, rules.csv_format, has_fragments)
        merged_df = join_in_place(
            decoded_df, has_odd_quotes, b"\n", rules.csv_format.first_row
        )
        parsed_df = stage_partitioned_by(
            _parsed(_strip_bom_and_cr(merged_df), rules), "reason"
        )
    # A partial record has no text to parse, so it never appears among the valid records.
    invalid_df = parsed_df.filter(F.isnotnull("reason"))
    reassembled_df = staged(
        _parsed(_strip_bom_and_cr(cut_records(invalid_df, b"\n")), rules)
    )
    return uncut_records(parsed_df).unionByName(reassembled_df)


def _strip_bom_and_cr(records_df: DataFrame) -> DataFrame:
    """Strip the file's byte order mark and any trailing carriage return from numbered records."""
    text = F.col("line_text")
    without_bom = F.when(
        F.col("line_no") == 1, F.regexp_replace(text, "\\A\N{BYTE ORDER MARK}", "")
    )
    return records_df.withColumn(
        "line_text", F.regexp_replace(without_bom.otherwise(text), r"\r\z", "")
    )


def _with_monotonic_id(lines_df: DataFrame) -> DataFrame:
    # A task reads each split sequentially, so the IDs are deterministic across retries.
    return lines_df.withColumn("_serial", F.monotonically_increasing_id())


def _compute_split_offsets(lines_df: DataFrame, *group_columns: str) -> DataFrame:
    return compute_slice_offsets(
        lines_df, ["source_file", *group_columns], "split_start", "_serial"
    )


def _with_line_no(
    lines_df: DataFrame, offsets_df: DataFrame, size_bytes: int | None = None
) -> DataFrame:
    joined_df = join_lookup(
        lines_df, offsets_df, ["source_file", "split_start"], lookup_bytes=size_bytes
    )
    return joined_df.withColumn("line_no", F.col("_serial") + F.col("_offset"))
