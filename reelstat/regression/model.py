"""Scoring, saving and loading of fitted linear models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.frames import create_local_df
from reelstat.operators.joins import ROW_OVERHEAD_BYTES, join_lookup
from reelstat.regression.formula import Category, Number, Term
from reelstat.sources.batch_tables import SnapshotTable

WEIGHT_SCHEMA = (
    "category string, number string, level string, weight double, is_wide boolean"
)


@dataclass(frozen=True)
class LevelWeights:
    """A lookup table of ``level`` and ``weight`` for one category, with its size statistics."""

    category: str
    table: DataFrame
    levels: int
    name_bytes: int


@dataclass(frozen=True)
class LinearModel:
    """Model weights by term and level. A non-categorical term has the single level ``None``.

    The weights of the highest-cardinality category are in ``wide`` instead, and stay distributed.
    """

    weights: Mapping[Term, Mapping[str | None, float]]
    wide: LevelWeights | None = None

    @property
    def inputs(self) -> list[str]:
        """The sorted names of the columns required for prediction."""
        return sorted({column for term in self.weights for column in term if column})

    def predict(
        self, df: DataFrame, output_col: str, skip_unseen: bool = False
    ) -> DataFrame:
        """Append the prediction, which is null if an input is missing or a level is unseen.

        With ``skip_unseen``, an unseen level contributes zero instead.
        """
        return predict_by_model_index(df, [self], F.lit(0), output_col, skip_unseen)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Append the prediction and a ``status`` column with the reason for any null prediction."""
        inputs = [Category(term.category) for term in self.weights if term.category]
        inputs += [Number(term.number) for term in self.weights if term.number]
        has_missing_input = reduce(
            or_, (variable.is_missing() for variable in inputs), F.lit(False)
        )
        status = (
            F.when(has_missing_input, "missing_input")
            .when(F.isnull(output_col), "unseen_level")
            .otherwise("scored")
        )
        return self.predict(df, output_col).select(
            *df.columns, status.alias("status"), output_col
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically write the weights and levels as a new snapshot under ``path``."""
        rows = [
            (*term, level, weight, False)
            for term, by_level in self.weights.items()
            for level, weight in (by_level or {None: None}).items()
        ]
        weights_df = create_local_df(spark, rows, WEIGHT_SCHEMA).coalesce(1)
        if self.wide:
            tag_cols = {"category": F.lit(self.wide.category), "is_wide": F.lit(True)}
            weights_df = weights_df.unionByName(
                self.wide.table.withColumns(tag_cols), allowMissingColumns=True
            )
        snapshots = SnapshotTable(spark, path, WEIGHT_SCHEMA)
        snapshots.write(weights_df, snapshots.next_batch())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load the latest model saved under ``path``."""
        snapshot_df = SnapshotTable(spark, path, WEIGHT_SCHEMA).read()
        rows = snapshot_df.filter("is_wide IS NOT TRUE").collect()
        if not rows:
            raise FileNotFoundError(f"No model has been saved in {path}.")
        weights = {Term(row.category, row.number): {} for row in rows}
        for row in rows:
            if row.weight is not None:
                weights[Term(row.category, row.number)][row.level] = row.weight
        wide_df = snapshot_df.filter("is_wide")
        agg_exprs = F.max("category"), F.count("*"), F.sum(F.octet_length("level"))
        category, *size_stats = wide_df.agg(*agg_exprs).first()
        return cls(
            weights,
            category
            and LevelWeights(category, wide_df["level", "weight"], *size_stats),
        )

    @classmethod
    def pinned(cls, spark: SparkSession, path: str, pinned_path: str) -> "LinearModel":
        """Load the model at ``pinned_path``, copying the latest one from ``path`` on first use."""
        if not SnapshotTable(spark, pinned_path, WEIGHT_SCHEMA).batches():
            cls.load(spark, path).save(spark, pinned_path)
        return cls.load(spark, pinned_path)


def predict_by_model_index(
    df: DataFrame,
    models: Sequence[LinearModel],
    model_index: Column,
    output_col: str,
    skip_unseen: bool = False,
) -> DataFrame:
    """Score each row with the model at ``model_index``. All models must have the same terms.

    Level weights are joined rather than inlined in the expression, because a lookup in a map
    literal is a linear scan for every row.
    """
    terms = list(models[0].weights)
    weight_cols = {
        term: f"_weight_{i}" for i, term in enumerate(terms) if term.category
    }
    joined_df = df.withColumn("_model", model_index)
    for category in dict.fromkeys(term.category for term in weight_cols):
        category_cols = {
            term: column
            for term, column in weight_cols.items()
            if term.category == category
        }
        joined_df = _join_level_weights(joined_df, models, category, category_cols)

    def build_term_expr(term: Term) -> Column:
        if term.category:
            weight = (
                F.zeroifnull(weight_cols[term])
                if skip_unseen
                else F.col(weight_cols[term])
            )
        else:
            by_model = [
                F.lit(model.weights[term].get(None)).cast("double") for model in models
            ]
            weight = F.get(F.array(*by_model), model_index)
        return weight * F.col(term.number) if term.number else weight

    prediction = F.nanvl(sum(map(build_term_expr, terms)), F.lit(None))
    return joined_df.select(*df.columns, prediction.alias(output_col))


def _join_level_weights(
    df: DataFrame,
    models: Sequence[LinearModel],
    category: str,
    weight_cols: Mapping[Term, str],
) -> DataFrame:
    rows = [
        (index, level, *(model.weights[term][level] for term in weight_cols))
        for index, model in enumerate(models)
        for level in model.weights[next(iter(weight_cols))]
    ]
    fields = [
        "_model int",
        f"`{category}` string",
        *(f"{c} double" for c in weight_cols.values()),
    ]
    row_bytes = ROW_OVERHEAD_BYTES + 8 * len(fields)
    total_bytes = sum(row_bytes + len(row[1].encode()) for row in rows)
    weights_df = create_local_df(df.sparkSession, rows, ", ".join(fields))
    for index, wide in enumerate(model.wide for model in models):
        if wide and wide.category == category:
            weights_df = weights_df.union(
                wide.table.select(F.lit(index), "level", "weight")
            )
            total_bytes += wide.levels * row_bytes + wide.name_bytes
    return join_lookup(
        df, weights_df, ["_model", category], "left", lookup_bytes=total_bytes
    )
