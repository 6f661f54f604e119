"""Huber regression with a fixed threshold, beyond which the loss is linear instead of quadratic.

MLlib's Huber loss always estimates a scale as well, so its threshold cannot be set in the target's
own units. Each step here is one Spark aggregation, and a handful of Newton steps usually suffices.
"""

from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.regression.formula import Formula
from reelstat.scratch import cached

# The optimizer stops when the fully damped step would lower the mean loss by less than this.
TOLERANCE = 1e-20


class RobustFit(NamedTuple):
    """The intercept and slopes that minimize the mean Huber loss over ``n`` rows."""

    n: int
    estimates: list[float | None]
    mean_loss: float | None


@dataclass(frozen=True)
class _OptimizerState:
    """The loss, its decrease over the last step, negative gradient and curvature at one iterate."""

    coefficients: np.ndarray
    n: int
    loss: float
    fall: float
    downhill: np.ndarray
    near_curvature: np.ndarray
    far_curvature: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        """Return the Newton step at damping 0, or at 1 the IRLS step, which never increases loss."""
        curvature = self.near_curvature + damping * self.far_curvature
        scale = np.sqrt(np.diag(curvature))
        scale[scale == 0] = 1.0
        scaled = curvature / np.outer(scale, scale)
        return np.linalg.lstsq(scaled, self.downhill / scale, rcond=1e-13)[0] / scale


def fit_huber(
    df: DataFrame, formula: Formula, threshold: float, weight: str | None = None
) -> RobustFit:
    """Fit numeric predictors on the complete rows, using ``weight`` as the frequency weight."""
    features = F.array(
        F.lit(1.0), *(predictor.centered() for predictor in formula.predictors)
    )
    train_df = df.dropna(subset=formula.columns).select(
        features.alias("x"),
        formula.target.centered().alias("y"),
        (F.col(weight) if weight else F.lit(1)).alias("w"),
    )
    num_coefs = len(formula.predictors) + 1
    with cached(train_df):
        initial_state = _evaluate_loss(
            train_df, np.zeros(num_coefs), np.zeros(num_coefs), threshold
        )
        if initial_state is None:
            return RobustFit(0, [None] * num_coefs, None)
        best = _minimize_loss(train_df, initial_state, threshold)

    intercept, *slopes = best.coefficients.tolist()
    offset = sum(slope * p.origin for slope, p in zip(slopes, formula.predictors))
    return RobustFit(
        best.n, [intercept + formula.target.origin - offset, *slopes], best.loss
    )


def _minimize_loss(
    train_df: DataFrame, state: _OptimizerState, threshold: float
) -> _OptimizerState:
    """Take damped Newton steps until the gradient vanishes or double precision is exhausted.

    The gradient is bounded because residuals are clipped.
    """
    damping = 1e-2
    while state.downhill @ state.step(1.0) > TOLERANCE:
        step = state.step(damping)
        candidate = _evaluate_loss(train_df, state.coefficients + step, step, threshold)
        exceeds_roundoff = np.abs(step).max() > 4 * np.spacing(
            np.abs(state.coefficients).max()
        )
        if candidate.fall > 0 and exceeds_roundoff:
            state = candidate
            damping = max(damping / 100, 1e-8)
        elif damping == 1.0:
            break
        else:
            damping = min(damping * 10, 1.0)
    return state


def _evaluate_loss(
    train_df: DataFrame, coefficients: np.ndarray, step: np.ndarray, threshold: float
) -> _OptimizerState | None:
    def dot_features(weights: np.ndarray) -> Column:
        return sum(F.col("x")[i] * weight for i, weight in enumerate(weights.tolist()))

    def clip(residual: Column) -> Column:
        return F.greatest(F.lit(-threshold), F.least(F.lit(threshold), residual))

    indices = range(len(coefficients))
    residual = F.col("y") - dot_features(coefficients)
    shift = dot_features(step)
    outlier_weight = "if(e = clipped, 0, clipped / e)"
    stat_exprs = [
        "clipped * (e - clipped / 2)",
        # Compute the loss decrease per row. Subtracting two total losses would suffer catastrophic
        # cancellation if one residual is huge.
        "(before * shift + (before - clipped) * (e - (before + clipped) / 2))",
        *(f"clipped * x[{i}]" for i in indices),
        *(f"if(e = clipped, x[{i}] * x[{j}], 0)" for i, j in product(indices, indices)),
        *(f"{outlier_weight} * x[{i}] * x[{j}]" for i, j in product(indices, indices)),
    ]
    residuals_df = train_df.withColumns(
        {
            "e": residual,
            "shift": shift,
            "clipped": clip(residual),
            "before": clip(residual + shift),
        }
    )
    n, *sums = residuals_df.selectExpr(
        "sum(w)", *(f"sum(w * {expr})" for expr in stat_exprs)
    ).collect()[0]
    if not n:
        return None
    (loss, loss_decrease), neg_gradient, curvatures = np.split(
        np.array(sums) / n, [2, 2 + len(indices)]
    )
    inlier_curvature, outlier_curvature = curvatures.reshape(
        2, len(indices), len(indices)
    )
    return _OptimizerState(
        coefficients,
        n,
        float(loss),
        float(loss_decrease),
        neg_gradient,
        inlier_curvature,
        outlier_curvature,
    )
