"""Which variables a model needs. All the fits that a question takes share one pass."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from reelstat.regression.formula import Formula, Variable
from reelstat.regression.least_squares import Fit, solve
from reelstat.regression.moments import measure
from reelstat.regression.reduction import build_system

# Adjusted R squared values this close differ only by rounding.
_TIE_TOLERANCE = 1e-12


class TermTest(NamedTuple):
    """The F test of the full model against the model that lacks ``variable``."""

    variable: str
    n: int
    df: int
    r2_without: float | None
    f_stat: float | None
    p_value: float | None


class SelectionStep(NamedTuple):
    """A variable that forward selection added, and the fit that it reached."""

    step_no: int
    variable: str
    n: int
    adj_r2: float


class _SubsetFitter:
    """Fits any subset of a formula's predictors on the rows that have all of them."""

    def __init__(self, df: DataFrame, formula: Formula):
        self._target = formula.target
        moments = measure(df.dropna(subset=formula.columns), formula.variables)
        self._system = build_system(moments, formula.variables)

    def fit(self, predictors: Iterable[Variable]) -> Fit:
        # Order changes neither the residuals nor the rank, and this one needs no further job.
        widest_first = sorted(
            predictors, key=lambda p: p.column != self._system.cells.layout.wide
        )
        return solve(self._system, Formula(self._target, tuple(widest_first)))


def run_term_tests(df: DataFrame, formula: Formula) -> list[TermTest]:
    """Test what each predictor adds to all the others; a category's levels count as one."""
    subsets = _SubsetFitter(df, formula)
    full = subsets.fit(formula.predictors)
    tests = []
    for dropped in formula.predictors:
        smaller = subsets.fit(p for p in formula.predictors if p != dropped)
        lost = full.predictors - smaller.predictors
        tests.append(
            TermTest(dropped.column, full.n, lost, smaller.r2, *full.f_test(smaller))
        )
    return tests


def run_forward_selection(
    df: DataFrame, candidates: Formula, min_gain: float
) -> list[SelectionStep]:
    """Add the predictor that most raises adjusted R squared, while one gains over ``min_gain``.

    A tie goes to the predictor listed first.
    """
    subsets = _SubsetFitter(df, candidates)
    chosen: list[Variable] = []
    steps: list[SelectionStep] = []
    reached = 0.0
    while True:
        fits = {
            p: subsets.fit([*chosen, p])
            for p in candidates.predictors
            if p not in chosen
        }
        scores = {p: fit.adj_r2 for p, fit in fits.items() if fit.adj_r2 is not None}
        if not scores or max(scores.values()) - reached <= min_gain:
            return steps
        best = next(
            p
            for p, score in scores.items()
            if score >= max(scores.values()) - _TIE_TOLERANCE
        )
        reached = scores[best]
        chosen.append(best)
        steps.append(SelectionStep(len(chosen), best.column, fits[best].n, reached))
