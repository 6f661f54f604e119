"""Bin years into fixed-width periods with labels such as ``1975-1979``."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Periods:
    """``count`` consecutive periods of ``years`` years each, starting at ``first_year``."""

    first_year: int
    years: int
    count: int

    @property
    def labels(self) -> list[str]:
        """The inclusive year range of each period, such as ``1975-1979``."""
        start_years = (
            self.first_year + index * self.years for index in range(self.count)
        )
        return [f"{start}-{start + self.years - 1}" for start in start_years]

    @property
    def column_names(self) -> list[str]:
        """The labels as identifiers, such as ``p1975_1979``."""
        return ["p" + label.replace("-", "_") for label in self.labels]

    def position(self, year: Column) -> Column:
        """Return the 1-based index of the period containing ``year``, or null if out of range."""
        last_year = self.first_year + self.years * self.count - 1
        period_index = F.floor((year - self.first_year) / self.years).cast("int") + 1
        return F.when(year.between(self.first_year, last_year), period_index)

    def label(self, position: Column) -> Column:
        """Return the label of the period at the 1-based ``position``."""
        return F.get(F.lit(self.labels), position - 1)


RELEASE_PERIODS = Periods(first_year=1975, years=5, count=10)
