"""How far predictions are from the truth, in sample and on rows left out of the fit."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.frames import create_local_df
from reelstat.regression.formula import Formula, Variable
from reelstat.regression.least_squares import Fit, solve
from reelstat.regression.model import predict_by_model_index
from reelstat.regression.moments import Moments, measure
from reelstat.regression.reduction import build_training_fold_systems

FIT_SCHEMA = (
    "n bigint, predictors int, r2 double, adj_r2 double, f_stat double, p_value double"
)


def get_fit_statistics(fit: Fit) -> tuple:
    """The size, goodness and overall significance of a fit, as a row of ``FIT_SCHEMA``."""
    return (fit.n, fit.predictors, fit.r2, fit.adj_r2, *fit.f_test())


def build_error_metrics(error: str, weight: str | None = None) -> list[Column]:
    """Aggregates over the rows that have an ``error``, each counted ``weight`` times.

    They are ``n``, ``mean_error``, ``mae``, ``rmse`` (dividing by n) and the percentages
    ``within_half`` and ``within_one``, whose limits count as within.
    """
    miss = F.col(error)
    rows = F.when(miss.isNotNull(), F.col(weight) if weight else F.lit(1))

    def mean(value: Column) -> Column:
        return F.sum(value * rows) / F.sum(rows)

    return [
        F.zeroifnull(F.sum(rows)).alias("n"),
        mean(miss).alias("mean_error"),
        mean(F.abs(miss)).alias("mae"),
        F.sqrt(mean(miss * miss)).alias("rmse"),
        (mean((F.abs(miss) <= 0.5).cast("double")) * 100).alias("within_half"),
        (mean((F.abs(miss) <= 1.0).cast("double")) * 100).alias("within_one"),
    ]


def compare_formulas(df: DataFrame, formulas: Mapping[str, Formula]) -> DataFrame:
    """One row per ``model`` with its fit statistics and in-sample errors.

    One pass over ``df`` fits all the models and a second scores them all.
    """
    fits = _fit_all(measure(df, _collect_variables(formulas)), formulas, [None])
    rows = [(name, *get_fit_statistics(fit)) for name, (fit,) in fits.items()]
    summary = create_local_df(df.sparkSession, rows, f"model string, {FIT_SCHEMA}")
    errors = (
        _compute_errors(df, fits, F.lit(0))
        .groupBy("model")
        .agg(*build_error_metrics("error"))
    )
    return summary.join(errors.drop("n", "mean_error"), "model", "left")


def validate(
    df: DataFrame, formulas: Mapping[str, Formula], fold: str, test_folds: int
) -> DataFrame:
    """Predict each fold from 0 to ``test_folds - 1`` with models fitted on all other rows.

    Rows of higher folds are only trained on. The result has a row per ``model`` and ``fold``. Of a
    fold's complete rows ``n_unseen`` have a level that training lacks and ``n_test`` are predicted.
    Errors are null unless the fit is unique, because otherwise they depend on which terms were left
    out. Any number of models and folds takes two passes over ``df``.
    """
    fits = _fit_all(
        measure(df, _collect_variables(formulas), fold=fold),
        formulas,
        range(test_folds),
    )
    trained = create_local_df(
        df.sparkSession,
        [
            (name, k, fit.n, fit.is_unique)
            for name in fits
            for k, fit in enumerate(fits[name])
        ],
        "model string, fold int, n_train bigint, is_unique boolean",
    )
    with_levels = [name for name, formula in formulas.items() if formula.categories]
    is_unseen = F.isnull("error") & F.col("model").isin(with_levels)
    counts = [
        F.count_if(~is_unseen).alias("n_test"),
        F.count_if(is_unseen).alias("n_unseen"),
    ]
    tested = (
        _compute_errors(df.filter(F.col(fold) < test_folds), fits, F.col(fold))
        .groupBy("model", "fold")
        .agg(*counts, *build_error_metrics("error"))
    )
    return trained.join(tested, ["model", "fold"], "left").select(
        "model",
        "fold",
        "n_train",
        F.zeroifnull("n_test").alias("n_test"),
        F.zeroifnull("n_unseen").alias("n_unseen"),
        *(
            F.when(F.col("is_unique"), F.col(c)).alias(c)
            for c in ("mae", "rmse", "within_one")
        ),
    )


def _fit_all(
    moments: Moments, formulas: Mapping[str, Formula], left_out: Sequence[int | None]
) -> dict[str, list[Fit]]:
    """Each formula without each fold. Their jobs are small, so they run side by side."""
    stored = moments.stored()

    def fits(formula: Formula) -> list[Fit]:
        return [
            solve(s, formula)
            for s in build_training_fold_systems(stored, formula.variables, left_out)
        ]

    in_this_job = inheritable_thread_target(stored.table.sparkSession)
    with ThreadPoolExecutor() as pool:
        running = {
            name: pool.submit(in_this_job(fits), f) for name, f in formulas.items()
        }
    return {name: outcome.result() for name, outcome in running.items()}


def _collect_variables(formulas: Mapping[str, Formula]) -> list[Variable]:
    return [variable for formula in formulas.values() for variable in formula.variables]


def _compute_errors(
    df: DataFrame, fits: Mapping[str, Sequence[Fit]], fold: Column
) -> DataFrame:
    """One ``error`` per model and row that has its variables; null if a level is unknown."""
    outcomes = []
    for index, (name, by_fold) in enumerate(fits.items()):
        formula, predicted = by_fold[0].formula, f"_predicted_{index}"
        df = predict_by_model_index(df, [fit.model for fit in by_fold], fold, predicted)
        outcomes.append(
            F.struct(
                F.lit(name).alias("model"),
                sum(v.is_missing().cast("int") for v in formula.variables).alias(
                    "missing"
                ),
                (F.col(formula.target.column) - F.col(predicted)).alias("error"),
            )
        )
    return df.select(fold.alias("fold"), F.inline(F.array(*outcomes))).filter(
        "missing = 0"
    )
