"""Ridge regression with per-level slopes that are shrunk toward the global slopes.

With nonlinear features this gives a flexible model that trains in a single pass, whereas boosted
trees need one pass per depth level of every tree. The result does not depend on how rows are
partitioned.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.regression.formula import INTERCEPT, Category, Formula, Term
from reelstat.regression.model import LevelWeights, LinearModel
from reelstat.regression.moments import Block, measure
from reelstat.scratch import checkpoint_eagerly

# Each penalty is the row count at which a level's effect is shrunk by half.
PENALTIES = (3.0, 10.0, 30.0, 100.0, 1000.0)

# Keeps the shared terms solvable when an input is constant.
_SHARED_PENALTY = 1e-3


def fit_ridge(
    df: DataFrame,
    formula: Formula,
    interactions: Sequence[Term],
    fold_col: str,
    folds: Sequence[int],
    penalties: Sequence[float] = PENALTIES,
) -> LinearModel:
    """Fit ``formula`` plus the per-level slopes named by ``interactions``.

    The first predictor must be the highest-cardinality category, and numeric predictors must be
    centered with roughly unit variance. The penalty is selected by cross-validation over
    ``folds``, which reuses the aggregated moments instead of rescanning the input.
    """
    wide, *other_predictors = formula.predictors
    if not isinstance(wide, Category) or any(
        p.term.number and p.origin for p in other_predictors
    ):
        raise ValueError(
            "Put a category first, and center the numbers instead of giving origins."
        )
    variables = [
        *formula.variables,
        *(Category(term.category) for term in interactions),
    ]
    cells = measure(df, variables, fold=fold_col).complete(variables, wide=wide.column)
    terms = [
        INTERCEPT,
        *(p.term for p in other_predictors),
        *interactions,
        formula.target.term,
    ]
    *columns, _ = cells.layout.columns(terms)
    width = len(columns) + 1
    weights = {term: {} for term in (wide.term, *terms[:-1])}
    build_equations = partial(_build_normal_equations, terms, folds, penalties)
    equations = cells.summarize(
        build_equations, np.add, width, len(penalties) * (2 * len(folds) + 1)
    )
    if equations is None:
        shared_weights = {term: {None: 0.0} for term in weights if not term.category}
        return LinearModel(
            weights | shared_weights | {INTERCEPT: {None: float(formula.target.origin)}}
        )

    def solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
        """Return the weights plus -1 for the target, so a dot product with a row is its error."""
        penalty_matrix = np.diag(
            [penalty if term.category else _SHARED_PENALTY for term, _ in columns]
        )
        return np.append(
            np.linalg.solve(gram[:-1, :-1] + penalty_matrix, gram[:-1, -1]), -1
        )

    def compute_cv_error(penalty_idx: int) -> float:
        fold_coefs = (
            solve_ridge(train, penalties[penalty_idx])
            for train in equations[penalty_idx, 1::2]
        )
        return sum(
            coefs @ test @ coefs
            for coefs, test in zip(fold_coefs, equations[penalty_idx, 2::2])
        )

    best_idx = min(range(len(penalties)), key=compute_cv_error)
    augmented_coefs = solve_ridge(equations[best_idx, 0], penalties[best_idx])
    for (term, level), weight in zip(columns, augmented_coefs.tolist()):
        weights[term][level] = weight
    weights[INTERCEPT][None] += formula.target.origin

    compute_effects = partial(
        _compute_level_effects, terms, penalties[best_idx], augmented_coefs
    )
    effects_df = checkpoint_eagerly(
        cells.per_level(compute_effects, "level string, weight double", width)
    )
    size_stats = effects_df.agg(F.count("*"), F.sum(F.octet_length("level"))).first()
    return LinearModel(weights, LevelWeights(wide.column, effects_df, *size_stats))


def _build_normal_equations(
    terms: Sequence[Term],
    folds: Sequence[int],
    penalties: Sequence[float],
    block: Block,
) -> np.ndarray:
    """Return a block's contribution to the normal equations, with its level effects eliminated.

    For each penalty, the equations for all rows come first. Each fold then adds its training
    equations and the quadratic form that gives its held-out squared error.
    """
    sums = block.level_sums(terms)
    gram = block.products(terms)
    matrices = [
        [gram - sums.T @ _compute_shrunk_means(sums, penalty)] for penalty in penalties
    ]
    level_index = {name: i for i, name in enumerate(block.level_names)}
    for test_block in map(block.in_fold, folds):
        test_sums = np.zeros_like(sums)
        test_gram = test_block.products(terms)
        test_sums[[level_index[name] for name in test_block.level_names]] = (
            test_block.level_sums(terms)
        )
        for equations, penalty in zip(matrices, penalties):
            means = _compute_shrunk_means(sums - test_sums, penalty)
            equations.append(gram - test_gram - (sums - test_sums).T @ means)
            equations.append(
                test_gram + (test_sums[:, :1] * means - 2 * test_sums).T @ means
            )
    return np.array(matrices)


def _compute_level_effects(
    terms: Sequence[Term], penalty: float, augmented_coefs: np.ndarray, block: Block
) -> dict:
    weights = -_compute_shrunk_means(block.level_sums(terms), penalty) @ augmented_coefs
    return {"level": pa.array(block.level_names, pa.string()), "weight": weights}


def _compute_shrunk_means(sums: np.ndarray, penalty: float) -> np.ndarray:
    return sums / (sums[:, :1] + penalty)
