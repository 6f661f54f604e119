"""Terms, variables and formulas that specify a linear model."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Term(NamedTuple):
    """A block of design matrix columns.

    The block has one column per level of ``category``, or a single column if it is unset. The
    values come from ``number``, or are the constant 1 if it is unset.
    """

    category: str | None = None
    number: str | None = None


INTERCEPT = Term()


@dataclass(frozen=True)
class Number:
    """A numeric variable.

    Values are centered on ``origin`` before aggregation. Any typical value works: centering does
    not change the model, and it preserves floating-point precision for variables such as year,
    whose spread is small relative to their magnitude.
    """

    column: str
    origin: float = 0.0

    @property
    def term(self) -> Term:
        return Term(number=self.column)

    def centered(self) -> Column:
        return F.col(self.column).cast("double") - self.origin

    def is_missing(self) -> Column:
        return F.isnull(self.column) | F.isnan(self.column)


@dataclass(frozen=True)
class Category:
    """A categorical variable.

    Each distinct string is a level; the first in code point order is the baseline.
    """

    column: str

    @property
    def term(self) -> Term:
        return Term(category=self.column)

    def is_missing(self) -> Column:
        return F.isnull(self.column)


Variable = Number | Category


@dataclass(frozen=True)
class Formula:
    """A regression of ``target`` on an intercept and ``predictors``, in that order."""

    target: Number
    predictors: tuple[Variable, ...]

    @property
    def variables(self) -> tuple[Variable, ...]:
        return (*self.predictors, self.target)

    @property
    def categories(self) -> list[str]:
        return [p.column for p in self.predictors if isinstance(p, Category)]

    @property
    def columns(self) -> list[str]:
        return [variable.column for variable in self.variables]
