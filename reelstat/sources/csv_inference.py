"""Schema inference for CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from reelstat.functions.csv_fields import split_fields, unquoted
from reelstat.functions.numbers import parse_double, parse_int

# Ordered from narrowest to widest. A column takes the widest type among its values.
TYPES = ("unknown", "int", "double", "string")


def infer_columns(
    lines_df: DataFrame, file_column: str, num_columns: int, missing_marker: str = "NA"
) -> DataFrame:
    """Infer the name, type and non-missing count of each file's first ``num_columns`` columns.

    ``lines_df`` must contain ``file_column``, ``line_no`` and ``line_text``. Each file is scanned
    independently and without sampling, so an anomalous value affects only its own file. Lines with
    malformed quoting or too many fields are ignored. A value is missing if it is empty or equals
    ``missing_marker``. A column name is null if the header is too short or has malformed quoting.
    """
    text = F.col("text")
    type_index = F.when(~text.isin("", missing_marker), _infer_narrowest_type(text))
    column_stats_df = (
        lines_df.filter("line_no > 1")
        .select(file_column, split_fields(F.col("line_text")).alias("fields"))
        .select(
            file_column,
            F.posexplode(
                F.when(F.array_size("fields") <= num_columns, F.col("fields"))
            ),
        )
        .select(file_column, "pos", unquoted(F.col("col")).alias("text"))
        .withColumn("type_index", type_index)
        .groupBy(file_column, "pos")
        .agg(
            F.max("type_index").alias("widest"), F.count("type_index").alias("present")
        )
    )

    column_names_df = (
        _parse_headers(lines_df, file_column)
        .withColumn("pos", F.explode(F.sequence(F.lit(0), F.lit(num_columns - 1))))
        .select(file_column, "pos", F.get("names", "pos").alias("column_name"))
    )
    return column_names_df.join(column_stats_df, [file_column, "pos"], "left").select(
        file_column,
        (F.col("pos") + 1).alias("position"),
        "column_name",
        F.get(F.lit(list(TYPES)), F.zeroifnull("widest")).alias("inferred_type"),
        F.zeroifnull("present").alias("present_values"),
    )


def infer_schema(
    lines_df: DataFrame, file_column: str, missing_marker: str = "NA"
) -> StructType:
    """Infer the narrowest schema that fits all files, which must have the same header.

    Columns with only missing values default to string.
    """
    headers = [
        row.names
        for row in _parse_headers(lines_df, file_column)
        .select("names")
        .distinct()
        .take(2)
    ]
    if len(headers) != 1 or not headers[0] or not all(headers[0]):
        raise ValueError(
            f"The files need one header that names every column; found {headers}."
        )
    columns_df = infer_columns(lines_df, file_column, len(headers[0]), missing_marker)
    types_by_position = dict(
        columns_df.groupBy("position").agg(F.collect_set("inferred_type")).collect()
    )
    fields = []
    for position, name in enumerate(headers[0], start=1):
        widest_type = max(types_by_position[position], key=TYPES.index)
        fields.append(
            StructField(
                name, DataType.fromDDL(widest_type.replace("unknown", "string"))
            )
        )
    return StructType(fields)


def _parse_headers(lines_df: DataFrame, file_column: str) -> DataFrame:
    header = F.regexp_replace("line_text", '\\A("?)\N{BYTE ORDER MARK}', "$1")
    names = F.transform(split_fields(header), unquoted)
    return lines_df.filter("line_no = 1").select(file_column, names.alias("names"))


def _infer_narrowest_type(text: Column) -> Column:
    return (
        F.when(parse_double(text).isNull(), TYPES.index("string"))
        .when(parse_int(text).isNull(), TYPES.index("double"))
        .otherwise(TYPES.index("int"))
    )
