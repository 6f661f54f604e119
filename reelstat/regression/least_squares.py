"""Ordinary least squares with standard significance tests, solved from aggregated moments."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.regression.formula import INTERCEPT, Formula, Number, Term, Variable
from reelstat.regression.model import LevelWeights, LinearModel
from reelstat.regression.moments import Block, measure
from reelstat.regression.reduction import (
    LevelStats,
    System,
    compute_level_means,
    build_system,
)
from reelstat.regression.significance import f_test_p_value, t_test_p_value

# A residual this small relative to the subtracted terms is treated as rounding error.
ROUNDING_TOLERANCE = 1e-12
RELATIVE_GAP_THRESHOLDS = (1e-11, 1e-7, 1e-3)
T_TEST_SCHEMA = "estimate double, std_error double, t_value double, p_value double"


def safe_divide(numerator: float | None, denominator: float | None) -> float | None:
    """Return the quotient, or None if it is undefined or not finite."""
    if numerator is None or not denominator:
        return None
    quotient = numerator / denominator
    return quotient if math.isfinite(quotient) else None


@dataclass(frozen=True)
class Coefficient:
    """A fitted coefficient. The estimate is None if the term is collinear with earlier terms."""

    term: Term
    level: str | None
    estimate: float | None = None
    std_error: float | None = None

    @property
    def name(self) -> str:
        if self.term.category:
            return f"{self.term.category}={self.level}"
        return self.term.number or "(Intercept)"

    @property
    def t_value(self) -> float | None:
        return safe_divide(self.estimate, self.std_error)


@dataclass(frozen=True)
class Slopes:
    """The solution of a reduced system: one slope per column and the inverse of their R factor."""

    columns: list[int]
    values: np.ndarray
    inverse: np.ndarray
    target: int
    variance: float | None

    def unexplained(
        self, mean_diffs: np.ndarray, unscaled_vars: np.ndarray
    ) -> list[tuple]:
        """Return the target's residual and its standard error for each row of mean differences."""
        inputs = mean_diffs[:, self.columns]
        estimates = mean_diffs[:, self.target] - inputs @ self.values
        return self.with_errors(
            estimates, unscaled_vars + np.square(inputs @ self.inverse).sum(axis=1)
        )

    def with_errors(
        self, estimates: np.ndarray, unscaled_vars: np.ndarray
    ) -> list[tuple]:
        """Pair estimates with standard errors, given variances in units of residual variance."""
        return [
            (
                estimate,
                (
                    None
                    if self.variance is None
                    else math.sqrt(self.variance * unscaled_var)
                ),
            )
            for estimate, unscaled_var in zip(estimates.tolist(), unscaled_vars)
        ]


@dataclass(frozen=True)
class LevelEffects:
    """The fixed effects of the absorbed category, computed lazily on the executors."""

    system: System
    slopes: Slopes
    redundant: Sequence[str]

    @property
    def category(self) -> str:
        return self.system.cells.layout.wide

    def table(self, dof: int = 0) -> DataFrame:
        """Return the sorted levels with a baseline flag and t-test (``dof`` degrees of freedom)."""
        terms = self.system.terms
        fold = self.system.left_out
        slopes = self.slopes
        baseline = self.system.factors.first_level
        omitted_levels = {baseline.name, *self.redundant}

        def compute_t_tests(block: Block) -> dict:
            block = block.without_fold(fold)
            counts, means, _ = compute_level_means(block, terms)
            effects = slopes.unexplained(
                means - baseline.means, 1 / counts + 1 / baseline.n
            )
            names = block.level_names.tolist()
            effects = [
                (None, None) if n in omitted_levels else e
                for n, e in zip(names, effects)
            ]
            t_values = [safe_divide(*effect) for effect in effects]
            return {
                "level": pa.array(names, pa.string()),
                "is_baseline": pa.array(
                    [name == baseline.name for name in names], pa.bool_()
                ),
                "estimate": pa.array(
                    [estimate for estimate, _ in effects], pa.float64()
                ),
                "std_error": pa.array(
                    [std_error for _, std_error in effects], pa.float64()
                ),
                "t_value": pa.array(t_values, pa.float64()),
                "p_value": pa.array(
                    [t_test_p_value(t, dof) for t in t_values], pa.float64()
                ),
            }

        schema = f"level string, is_baseline boolean, {T_TEST_SCHEMA}"
        return self.system.cells.per_level(
            compute_t_tests, schema, len(self.system.columns)
        )

    def weights(self) -> LevelWeights:
        """Return each level's contribution to a prediction."""
        weights_df = self.table().select(
            "level", F.zeroifnull("estimate").alias("weight")
        )
        factors = self.system.factors
        return LevelWeights(
            self.category, weights_df, factors.levels, factors.name_bytes
        )


@dataclass(frozen=True)
class Fit:
    """A model fitted on ``n`` rows. Undefined statistics are None.

    ``absorbed`` holds the highest-cardinality category, and ``coefficients`` all other terms.
    """

    formula: Formula
    n: int
    coefficients: tuple[Coefficient, ...]
    baselines: dict[str, str]
    residual_squares: float
    total_squares: float
    absorbed: LevelEffects | None = None

    @property
    def estimates(self) -> list[float | None]:
        """The intercept, then the other ``coefficients`` in formula order."""
        return [coefficient.estimate for coefficient in self.coefficients]

    @property
    def is_unique(self) -> bool:
        """Whether every term could be estimated."""
        return None not in self.estimates and not (
            self.absorbed and self.absorbed.redundant
        )

    @property
    def predictors(self) -> int:
        """The number of linearly independent terms, excluding the intercept."""
        absorbed_dof = self.absorbed.system.factors.levels - 1 if self.absorbed else 0
        return absorbed_dof + sum(
            estimate is not None for estimate in self.estimates[1:]
        )

    @property
    def residual_degrees(self) -> int:
        return max(self.n - self.predictors - 1, 0)

    @property
    def residual_variance(self) -> float | None:
        return safe_divide(self.residual_squares, self.residual_degrees)

    @property
    def r2(self) -> float | None:
        return safe_divide(
            self.total_squares - self.residual_squares, self.total_squares
        )

    @property
    def adj_r2(self) -> float | None:
        variance_ratio = safe_divide(
            self.residual_variance, safe_divide(self.total_squares, self.n - 1)
        )
        return None if variance_ratio is None else 1 - variance_ratio

    def p_values(self) -> list[float | None]:
        """Return the p-value of each coefficient's two-sided t-test against zero."""
        dof = self.residual_degrees
        return [
            t_test_p_value(coefficient.t_value, dof)
            for coefficient in self.coefficients
        ]

    def f_test(
        self, restricted: "Fit | None" = None
    ) -> tuple[float | None, float | None]:
        """Return the F statistic and p-value against a nested model fitted on the same rows.

        ``restricted`` defaults to the intercept-only model.
        """
        restricted_rss = (
            restricted.residual_squares if restricted else self.total_squares
        )
        numerator_dof = self.predictors - (restricted.predictors if restricted else 0)
        mean_square = safe_divide(
            max(restricted_rss - self.residual_squares, 0.0), numerator_dof
        )
        f_stat = safe_divide(mean_square, self.residual_variance)
        return f_stat, f_test_p_value(f_stat, numerator_dof, self.residual_degrees)

    @property
    def model(self) -> LinearModel:
        """The model used for scoring. Baseline levels and dropped terms have zero weight."""
        weights = {
            term: {} for term in (INTERCEPT, *(p.term for p in self.formula.predictors))
        }
        for category, level in self.baselines.items():
            weights[Term(category)][level] = 0.0
        for coefficient in self.coefficients if self.n else ():
            weights[coefficient.term][coefficient.level] = coefficient.estimate or 0.0
        return LinearModel(weights, self.absorbed and self.absorbed.weights())


def fit(df: DataFrame, formula: Formula, weight: str | None = None) -> Fit:
    """Fit ``formula`` on the complete rows, using ``weight`` as the frequency weight column."""
    return solve(
        build_system(measure(df, formula.variables, weight), formula.variables), formula
    )


def solve(system: System, formula: Formula) -> Fit:
    """Fit ``formula`` from a system that covers its variables, without rescanning the input."""
    if system.n == 0:
        terms = [
            INTERCEPT,
            *(p.term for p in formula.predictors if isinstance(p, Number)),
        ]
        return Fit(
            formula, 0, tuple(Coefficient(term, None) for term in terms), {}, 0.0, 0.0
        )

    wide = system.cells.layout.wide
    has_absorbed = wide in formula.categories
    system, redundant = (
        _drop_collinear_levels(system, formula) if has_absorbed else (system, [])
    )
    factors, n = system.factors, system.n
    columns = _columns(system, formula.predictors)
    (target,) = system.occurring(formula.target.term)
    basis = _OrthonormalBasis(system, has_absorbed, columns)
    coefs, residuals = basis.explain(target)
    dof = max(n - len(basis.columns) - (factors.levels if has_absorbed else 1), 0)
    rss = float(residuals @ residuals) if dof else 0.0
    slopes = Slopes(basis.columns, coefs, basis.inverse, target, safe_divide(rss, dof))

    baseline = (
        factors.first_level if has_absorbed else LevelStats("", n, factors.sums / n)
    )
    origins = {v.term: v.origin for v in formula.variables if isinstance(v, Number)}
    means = baseline.means + [origins.get(term, 0) for term, _ in system.columns]
    (intercept,) = slopes.unexplained(means[None], 1 / baseline.n)
    estimates = dict(
        zip(basis.columns, slopes.with_errors(coefs, np.square(basis.inverse).sum(1)))
    )
    narrow_categories = [
        category for category in formula.categories if category != wide
    ]
    return Fit(
        formula,
        n,
        coefficients=(
            Coefficient(INTERCEPT, None, *intercept),
            *(Coefficient(*system.columns[i], *estimates.get(i, ())) for i in columns),
        ),
        baselines={
            c: system.columns[system.occurring(Term(c))[0]][1]
            for c in narrow_categories
        },
        residual_squares=rss,
        total_squares=float(
            np.square(_OrthonormalBasis(system, False, []).explain(target)[1]).sum()
        ),
        absorbed=LevelEffects(system, slopes, redundant) if has_absorbed else None,
    )


def _columns(system: System, predictors: Sequence[Variable]) -> list[int]:
    """Return the column indices of the non-absorbed ``predictors`` in order, without baselines."""
    return [
        i for p in predictors for i in system.occurring(p.term)[bool(p.term.category) :]
    ]


class _OrthonormalBasis:
    """A Gram-Schmidt basis of centered columns, skipping those collinear with earlier ones."""

    def __init__(self, system: System, within_levels: bool, candidates: Sequence[int]):
        factor = system.factors.within if within_levels else system.overall
        self._sizes = np.linalg.norm(factor, axis=0)
        self._factor = factor if within_levels else factor[1:]
        self._directions = np.zeros((len(candidates), len(self._factor)))
        self._inverse = np.zeros((len(candidates), len(candidates)))
        self.columns: list[int] = []
        for column in candidates:
            coefs, residual = self.explain(column)
            if norm := np.linalg.norm(residual):
                rank = len(self.columns)
                self._directions[rank] = residual / norm
                self._inverse[: rank + 1, rank] = np.append(-coefs, 1) / norm
                self.columns.append(column)

    @property
    def inverse(self) -> np.ndarray:
        """The inverse of the triangular factor of ``columns``."""
        return self._inverse[: len(self.columns), : len(self.columns)]

    def explain(self, column: int) -> tuple[np.ndarray, np.ndarray]:
        """Regress ``column`` on ``columns`` and return the coefficients and the residual.

        The residual is set to zero if it is within rounding error.
        """
        basis = self._directions[: len(self.columns)]
        residual = self._factor[:, column]
        projection = 0
        # The second pass reorthogonalizes to remove rounding error from the first.
        for _ in range(2):
            update = basis @ residual
            residual = residual - update @ basis
            projection = projection + update
        coefs = self.inverse @ projection
        tolerance = ROUNDING_TOLERANCE * (
            self._sizes[column] + np.abs(coefs) @ self._sizes[self.columns]
        )
        return coefs, residual * (np.linalg.norm(residual) > tolerance)


def _drop_collinear_levels(
    system: System, formula: Formula
) -> tuple[System, list[str]]:
    """Merge wide-category levels that are collinear with earlier terms into the baseline.

    Absorbing effectively puts that category first, so the earlier term would be dropped instead.
    If a term is constant within levels after partialling out the terms before it, the redundant
    level is the last one in which that constant differs from the baseline's.
    """
    wide, redundant = system.cells.layout.wide, []
    preceding = _columns(
        system, list(takewhile(lambda p: p.column != wide, formula.predictors))
    )
    independent = _OrthonormalBasis(system, False, preceding).columns
    for column in sorted(
        set(independent) - set(_OrthonormalBasis(system, True, independent).columns),
        key=independent.index,
    ):
        basis = _OrthonormalBasis(
            system, True, independent[: independent.index(column)]
        )
        columns = [*basis.columns, column]
        coefs = [*basis.explain(column)[0], -1]
        for level in _find_last_differing_levels(system, columns, coefs):
            merged = system.with_baseline([*redundant, level])
            if column in _OrthonormalBasis(merged, True, columns).columns:
                system, redundant = merged, [*redundant, level]
                break
    return system, redundant


def _find_last_differing_levels(
    system: System, columns: list[int], coefs: list[float]
) -> list[str]:
    """Return, per threshold, the last level whose combination of means differs from the baseline's.

    Increasing thresholds are used because a small gap may only be rounding error.
    """
    terms = system.terms
    fold = system.left_out
    baseline_means = system.factors.first_level.means[columns]

    def compute_gaps(block: Block) -> dict:
        block = block.without_fold(fold)
        gaps = np.abs(
            (compute_level_means(block, terms)[1][:, columns] - baseline_means) @ coefs
        )
        return {"level": pa.array(block.level_names, pa.string()), "gap": gaps}

    gaps_df = system.cells.per_level(
        compute_gaps, "level string, gap double", len(system.columns)
    )
    max_gap = gaps_df.agg(F.max("gap")).first()[0]
    differing = (
        F.when(F.col("gap") > max_gap * threshold, F.col("level"))
        for threshold in RELATIVE_GAP_THRESHOLDS
    )
    return [
        level
        for level in gaps_df.agg(*map(F.max, differing)).first()
        if level is not None
    ]
