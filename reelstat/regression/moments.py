"""Single-pass aggregation of the sufficient statistics behind every linear fit.

Rows are aggregated into cells of counts, sums and cross-products. A cell is one combination of
levels, fold and missing-value pattern, so the number of cells does not grow with the row count and
a skewed level is pre-aggregated before the shuffle like any other. Cells keyed by category levels
stay distributed.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.regression.formula import Category, Number, Term, Variable
from reelstat.scratch import checkpoint_eagerly
from reelstat.workers import get_run_offsets, distribute_library, rebatch_by_key

# Budgets for the values a task materializes per block, and those all tasks return to the driver.
NUMBERS_AT_ONCE = 4_000_000
NUMBERS_RETURNED = 32_000_000

Summary = TypeVar("Summary")


def measure(
    df: DataFrame,
    variables: Iterable[Variable],
    weight: str | None = None,
    fold: str | None = None,
) -> "Moments":
    """Lazily aggregate the moments of ``variables``, using ``weight`` as the frequency weight.

    ``fold`` names a column of small integer fold IDs by which rows can later be held out.
    """
    variables = tuple(dict.fromkeys(variables))
    numeric_vars = [variable for variable in variables if isinstance(variable, Number)]
    missing_mask = sum(
        v.is_missing().cast("bigint") * (1 << bit) for bit, v in enumerate(variables)
    )
    input_df = df.select(
        *_get_category_columns(variables),
        (F.col(fold) if fold else F.lit(0)).alias("_fold"),
        missing_mask.alias("_missing"),
        (F.col(weight) if weight else F.lit(1)).alias("_weight"),
        F.lit(1.0).alias("_x0"),
        *(
            number.centered().alias(f"_x{i}")
            for i, number in enumerate(numeric_vars, start=1)
        ),
    )
    indices = range(len(numeric_vars) + 1)
    agg_exprs = [
        *(
            f"sum(_weight * _x{i} * _x{j}) AS _sum_{i}_{j}"
            for i, j in combinations_with_replacement(indices, 2)
        ),
        *(f"{agg}(_x{i}) AS _{agg}_{i}" for i in indices[1:] for agg in ("min", "max")),
    ]
    grouped = input_df.groupBy("_fold", "_missing", *_get_category_columns(variables))
    return Moments(variables, grouped.agg(*map(F.expr, agg_exprs)))


@dataclass(frozen=True)
class Moments:
    """The aggregated cells of all rows, including rows with missing values."""

    variables: tuple[Variable, ...]
    table: DataFrame

    def stored(self) -> "Moments":
        """Materialize the cells for reuse across formulas.

        Without categories there are few cells, so they are collected instead of checkpointed.
        """
        if _get_category_columns(self.variables):
            return Moments(self.variables, checkpoint_eagerly(self.table))
        local_df = self.table.sparkSession.createDataFrame(self.table.toArrow())
        return Moments(self.variables, local_df)

    def complete(
        self, variables: Sequence[Variable], wide: str | None = None
    ) -> "Cells":
        """Return the cells of the complete cases for ``variables``, grouped by their levels.

        ``wide`` is the category that stays distributed, by default the highest-cardinality one.
        """
        required_mask = sum(
            1 << self.variables.index(variable) for variable in set(variables)
        )
        cells_df, categories = self.table.filter(
            f"_missing & {required_mask} = 0"
        ), _get_category_columns(variables)
        if categories != _get_category_columns(self.variables):
            stat_cols = [
                c for c in cells_df.columns if c.startswith(("_sum_", "_min_", "_max_"))
            ]
            agg_exprs = (F.expr(f"{c.split('_')[1]}({c}) AS {c}") for c in stat_cols)
            cells_df = cells_df.groupBy("_fold", *categories).agg(*agg_exprs)
        numeric_cols = (
            None,
            *(v.column for v in self.variables if isinstance(v, Number)),
        )
        if len(categories) < 2:
            return Cells(
                cells_df,
                CategoryLayout(
                    numeric_cols, next(iter(categories), None), {None: [None]}
                ),
            )
        cells_df = checkpoint_eagerly(cells_df)
        return Cells(
            cells_df,
            CategoryLayout(
                numeric_cols, *_resolve_category_levels(cells_df, categories, wide)
            ),
        )


@dataclass(frozen=True)
class CategoryLayout:
    """The ``wide`` (highest-cardinality) category and the ``levels`` of all other categories."""

    numbers: Sequence[str | None]
    wide: str | None
    levels: Mapping[str | None, list]

    def columns(self, terms: Iterable[Term]) -> list[tuple[Term, str | None]]:
        """Expand ``terms``, which exclude the wide category, into ordered design matrix columns."""
        return [(term, level) for term in terms for level in self.levels[term.category]]


class Cells:
    """Cells sorted by the wide category and checkpointed, which tasks process in blocks."""

    def __init__(self, table: DataFrame, layout: CategoryLayout):
        self.layout = layout
        self._table = (
            checkpoint_eagerly(table.orderBy(layout.wide)) if layout.wide else table
        )

    def summarize(
        self,
        summary: Callable[["Block"], Summary],
        merge: Callable[[Summary, Summary], Summary],
        width: int,
        matrices: int,
    ) -> Summary | None:
        """Apply ``summary`` to each block and reduce the results with ``merge``.

        Each result holds ``matrices`` square matrices of size ``width``.
        """
        if not self.layout.wide:
            return summary(Block(self._table.toArrow(), self.layout))
        read_blocks = self._block_reader(width)

        def summarize_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            summaries = map(summary, read_blocks(batches))
            if (first := next(summaries, None)) is not None:
                yield pa.record_batch(
                    {"summary": [pickle.dumps(reduce(merge, summaries, first))]}
                )

        coalesced_df = self._table.coalesce(
            max(NUMBERS_RETURNED // (matrices * width**2), 1)
        )
        partials = coalesced_df.mapInArrow(
            summarize_partition, "summary binary"
        ).collect()
        return (
            reduce(merge, (pickle.loads(row.summary) for row in partials))
            if partials
            else None
        )

    def per_level(
        self, transform: Callable[["Block"], dict], schema: str, width: int
    ) -> DataFrame:
        """Map each block to output columns with ``transform``, in order of the wide category."""
        read_blocks = self._block_reader(width)
        return self._table.mapInArrow(
            lambda batches: (
                pa.record_batch(transform(block)) for block in read_blocks(batches)
            ),
            schema,
        )

    def renamed(self, levels: Sequence[str], new_name: str) -> "Cells":
        """Return the cells with the given wide-category ``levels`` relabeled as ``new_name``."""
        wide_col = F.col(self.layout.wide)
        relabeled = F.when(wide_col.isin(list(levels)), new_name).otherwise(wide_col)
        return Cells(self._table.withColumn(self.layout.wide, relabeled), self.layout)

    def _block_reader(
        self, width: int
    ) -> Callable[[Iterable[pa.RecordBatch]], Iterator["Block"]]:
        distribute_library(self._table.sparkSession)
        layout = self.layout
        batch_size = max(NUMBERS_AT_ONCE // width, width)
        return lambda batches: (
            Block(t, layout) for t in rebatch_by_key(batches, layout.wide, batch_size)
        )


class Block:
    """All cells for a subset of the wide category's levels.

    If there is no wide category, all cells belong to a single level.
    """

    def __init__(self, cells: pa.Table, layout: CategoryLayout):
        self._cells, self._layout = cells, layout
        names = (
            cells[layout.wide].to_numpy()
            if layout.wide
            else np.full(len(cells), "", object)
        )
        offsets = get_run_offsets(names)
        self.first_cells = offsets[:-1]
        self.level_names = names[self.first_cells]
        self.level_of_cell = np.repeat(
            np.arange(len(self.first_cells)), np.diff(offsets)
        )
        self.counts = self._sum(None, None)

    def in_fold(self, fold: int) -> "Block":
        """Return the cells in ``fold``."""
        return Block(
            self._cells.filter(self._cells["_fold"].to_numpy() == fold), self._layout
        )

    def without_fold(self, fold: int | None) -> "Block":
        """Return the cells outside ``fold``."""
        return Block(
            self._cells.filter(self._cells["_fold"].to_numpy() != fold), self._layout
        )

    def cell_means(self, terms: Sequence[Term]) -> np.ndarray:
        """Return the per-cell mean of each design matrix column. Means of constants are exact."""
        term_means = []
        for term in terms:
            codes, num_levels = self._codes(term)
            term_means.append(np.zeros((len(codes), num_levels)))
            term_means[-1][np.arange(len(codes)), codes] = self._mean(term.number)
        return np.hstack(term_means)

    def scatter(self, numeric_cols: Sequence[str]) -> np.ndarray:
        """Return the within-cell scatter matrix of ``numeric_cols``.

        Cells are centered before summing, so a huge value in one costs the others no precision.
        """

        def compute_entry(a: str, b: str) -> float:
            centered = self._sum(a, b) - self._sum(None, a) * self._mean(b)
            return centered[self._varies(a) & self._varies(b)].sum()

        return np.array(
            [[compute_entry(a, b) for b in numeric_cols] for a in numeric_cols]
        )

    def level_sums(self, terms: Sequence[Term]) -> np.ndarray:
        """Return the per-level sum of each design matrix column."""
        level_codes = self.level_of_cell, len(self.level_names)
        return np.hstack(
            [
                _table(level_codes, self._codes(t), self._sum(None, t.number))
                for t in terms
            ]
        )

    def products(self, terms: Sequence[Term]) -> np.ndarray:
        """Return the Gram matrix ``X'X`` of the design matrix."""
        encoded = [(self._codes(term), term.number) for term in terms]
        return np.block(
            [[_table(a, b, self._sum(x, y)) for b, y in encoded] for a, x in encoded]
        )

    def _sum(self, a: str | None, b: str | None) -> np.ndarray:
        i, j = sorted(map(self._layout.numbers.index, (a, b)))
        return self._cells[f"_sum_{i}_{j}"].to_numpy()

    def _extreme(self, agg: str, number: str) -> np.ndarray:
        return self._cells[f"_{agg}_{self._layout.numbers.index(number)}"].to_numpy()

    def _varies(self, number: str) -> np.ndarray:
        return self._extreme("min", number) < self._extreme("max", number)

    def _mean(self, number: str | None) -> np.ndarray:
        mean = self._sum(None, number) / self.counts
        if number is None:
            return mean
        return np.where(self._varies(number), mean, self._extreme("min", number))

    def _codes(self, term: Term) -> tuple[np.ndarray, int]:
        """Return each cell's level index for ``term``, and the number of levels."""
        if term.category is None:
            return np.zeros(len(self._cells), np.int64), 1
        column = self._cells[term.category]
        levels = self._layout.levels[term.category]
        codes = pc.index_in(column, pa.array(levels, column.type))
        return codes.to_numpy().astype(np.int64), len(levels)


def _get_category_columns(variables: Iterable[Variable]) -> list[str]:
    return [v.column for v in dict.fromkeys(variables) if isinstance(v, Category)]


def _resolve_category_levels(
    cells_df: DataFrame, categories: Sequence[str], wide: str | None
) -> tuple[str, dict]:
    """Choose the wide category and collect the sorted levels of the others.

    Cardinalities are checked before collecting, and the wide category's levels are never collected.
    """
    cardinalities = cells_df.agg(
        *(F.approx_count_distinct(c).alias(c) for c in categories)
    ).first()
    wide = wide or max(categories, key=lambda category: cardinalities[category])
    narrow_categories = [category for category in categories if category != wide]
    width = sum(cardinalities[category] for category in narrow_categories)
    if 16 * width**2 > _result_limit(cells_df):
        raise MemoryError(
            f"Besides {wide}, the categories have about {width:,} levels. Their equations need more"
            " than spark.driver.maxResultSize allows."
        )
    levels = cells_df.agg(*map(F.collect_set, narrow_categories)).first()
    return wide, {None: [None], **dict(zip(narrow_categories, map(sorted, levels)))}


def _result_limit(df: DataFrame) -> float:
    conf = df.sparkSession.sparkContext._jsc.getConf()
    return conf.getSizeAsBytes("spark.driver.maxResultSize", "1g") or np.inf


def _table(
    rows: tuple[np.ndarray, int], columns: tuple[np.ndarray, int], values
) -> np.ndarray:
    (row_codes, num_rows), (col_codes, num_cols) = rows, columns
    return np.bincount(
        row_codes * num_cols + col_codes, values, num_rows * num_cols
    ).reshape(num_rows, num_cols)
