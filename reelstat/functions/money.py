"""Parse and format dollar amount strings, such as ``$12,345,678.00``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstat.functions.numbers import parse_decimal, parse_double

# Formatting characters that do not affect an amount's value.
MONEY_FORMAT_CHARS = ("$", ",", " ")


def strip_money_formatting(text: Column | str) -> Column:
    """Remove ``MONEY_FORMAT_CHARS``. Other characters, such as non-breaking spaces, are kept."""
    for char in MONEY_FORMAT_CHARS:
        text = F.replace(text, F.lit(char))
    return text


def money_as_double(text: Column | str) -> Column:
    """Parse an amount as an unrounded double for statistics; null if invalid. Allows exponents."""
    return parse_double(strip_money_formatting(text))


def money_as_decimal(text: Column | str) -> Column:
    """Parse an amount to the cent for accounting; null if invalid or over 16 integer digits."""
    return parse_decimal(strip_money_formatting(text), 18, 2)


def sum_money(text: Column | str) -> Column:
    """Sum the parseable amounts to the cent, as ``decimal(38,2)``."""
    return F.sum(money_as_decimal(text).cast("decimal(28,2)"))


def billions_label(billions: Column) -> Column:
    """Format an amount in billions as a chart label, such as ``$12.3B``."""
    return F.when(billions.isNotNull(), F.format_string("$%.1fB", billions))
