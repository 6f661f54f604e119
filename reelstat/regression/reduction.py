"""Reduction of aggregated cells to a small least squares system.

The wide (highest-cardinality) category is absorbed: all other columns are centered within its
levels (Frisch-Waugh-Lovell). Each task reduces its cells to a triangular factor by QR
decomposition, and factors are merged the same way. Unlike sums of squares, these retain enough
precision to distinguish a rare level from a single huge value.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np

from reelstat.regression.formula import INTERCEPT, Term, Variable
from reelstat.regression.moments import Block, Cells, CategoryLayout, Moments

# A numeric column is treated as collinear if less than this fraction of its variance is left
# unexplained, since sums of squares cannot resolve a smaller difference.
COLLINEARITY_TOLERANCE = 1e-11


class LevelStats(NamedTuple):
    """The name, row count and design matrix column means of one level of the wide category."""

    name: str
    n: float
    means: np.ndarray


@dataclass(frozen=True)
class ScatterFactors:
    """Triangular factors ``R`` of the design matrix, split by the wide category.

    ``R'R`` is the within-level scatter for ``within``, and ``X'X`` of level means for ``between``.
    """

    within: np.ndarray
    between: np.ndarray
    sums: np.ndarray
    levels: int
    name_bytes: int
    first_level: LevelStats


@dataclass(frozen=True)
class System:
    """Statistics collected from the rows outside one fold. ``factors`` is None if there are none.

    It can be reused for any formula over its variables. Column 0 is the intercept.
    """

    cells: Cells
    terms: Sequence[Term]
    left_out: int | None
    factors: ScatterFactors | None

    @property
    def n(self) -> int:
        return round(self.factors.sums[0]) if self.factors else 0

    @cached_property
    def columns(self) -> list[tuple[Term, str | None]]:
        return self.cells.layout.columns(self.terms)

    @cached_property
    def overall(self) -> np.ndarray:
        """The R factor of ``X'X``, with no category absorbed."""
        if self.factors is None:
            return np.zeros((1, len(self.columns)))
        return _compute_r_factor(self.factors.between, self.factors.within)

    def occurring(self, term: Term) -> list[int]:
        """Return the column indices of a non-absorbed term, excluding unobserved levels."""
        indices = [
            i for i, (column_term, _) in enumerate(self.columns) if column_term == term
        ]
        return [i for i in indices if not term.category or self.factors.sums[i]]

    def with_baseline(self, levels: Sequence[str]) -> "System":
        """Return the system with the given wide-category ``levels`` merged into the baseline."""
        cells = self.cells.renamed(levels, self.factors.first_level.name)
        (factors,) = _compute_fold_factors(cells, self.terms, [self.left_out])
        return System(self.cells, self.terms, self.left_out, factors)


def build_system(moments: Moments, variables: Sequence[Variable]) -> System:
    """Build the system from the rows in which none of ``variables`` is missing."""
    return build_training_fold_systems(moments, variables, [None])[0]


def build_training_fold_systems(
    moments: Moments, variables: Sequence[Variable], folds: Sequence[int | None]
) -> list[System]:
    """Build a training system for each held-out fold, in a single pass over the cells."""
    cells = moments.complete(variables)
    terms = [INTERCEPT, *(v.term for v in variables if v.column != cells.layout.wide)]
    return [
        System(cells, terms, *pair)
        for pair in zip(folds, _compute_fold_factors(cells, terms, folds))
    ]


def compute_level_means(
    block: Block, terms: Sequence[Term]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each level's row count and column means, and each cell's deviation from those means.

    Sums are taken relative to a level's first cell, so a column that is constant within the level
    has deviations of exactly zero.
    """
    cell_means = block.cell_means(terms)
    first_means = cell_means[block.first_cells]
    cell_means -= first_means[block.level_of_cell]
    counts = np.add.reduceat(block.counts, block.first_cells)
    offsets = (
        np.add.reduceat(cell_means * block.counts[:, None], block.first_cells)
        / counts[:, None]
    )
    return counts, first_means + offsets, cell_means - offsets[block.level_of_cell]


def _compute_fold_factors(
    cells: Cells, terms: Sequence[Term], folds: Sequence
) -> list[ScatterFactors | None]:
    factorize = partial(_factorize, cells.layout, terms)
    fold_factors = cells.summarize(
        lambda block: [factorize(block.without_fold(fold)) for fold in folds],
        lambda left, right: list(map(_merge_factors, left, right)),
        width=len(cells.layout.columns(terms)),
        matrices=2 * len(folds),
    )
    return fold_factors or [None] * len(folds)


def _factorize(
    layout: CategoryLayout, terms: Sequence[Term], block: Block
) -> ScatterFactors | None:
    if not len(block.counts):
        return None
    counts, means, deviations = compute_level_means(block, terms)
    numeric_cols = {
        i: term.number
        for i, (term, _) in enumerate(layout.columns(terms))
        if term.number
    }
    within_cell_factor = np.zeros((len(numeric_cols), means.shape[1]))
    within_cell_factor[:, list(numeric_cols)] = _cholesky(
        block.scatter(list(numeric_cols.values()))
    )
    return ScatterFactors(
        within=_compute_r_factor(
            deviations * np.sqrt(block.counts)[:, None], within_cell_factor
        ),
        between=_compute_r_factor(means * np.sqrt(counts)[:, None]),
        sums=counts @ means,
        levels=len(counts),
        name_bytes=sum(len(name.encode()) for name in block.level_names),
        first_level=LevelStats(block.level_names[0], counts[0], means[0]),
    )


def _merge_factors(
    a: ScatterFactors | None, b: ScatterFactors | None
) -> ScatterFactors | None:
    if a is None or b is None:
        return a or b
    return ScatterFactors(
        within=_compute_r_factor(a.within, b.within),
        between=_compute_r_factor(a.between, b.between),
        sums=a.sums + b.sums,
        levels=a.levels + b.levels,
        name_bytes=a.name_bytes + b.name_bytes,
        first_level=min(a.first_level, b.first_level, key=lambda level: level.name),
    )


def _compute_r_factor(*matrices: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack(matrices), mode="r")


def _cholesky(scatter: np.ndarray) -> np.ndarray:
    """Return the upper Cholesky factor, with zero rows for columns collinear with earlier ones."""
    factor = np.zeros_like(scatter)
    for i, row in enumerate(scatter):
        residual = row[i:] - factor[:, i] @ factor[:, i:]
        if residual[0] > COLLINEARITY_TOLERANCE * abs(row[i]):
            factor[i, i:] = residual / np.sqrt(residual[0])
    return factor
