"""Reference least squares implementation: a dense design matrix, QR and numerical integration."""

import math

import numpy as np

from reelstat.queries.sql_parts import CLEAN_CTE
from tests.compare import records


def load_clean_records(data_dir):
    columns = "*, worldwide_gross_numeric AS gross, gross / 1e9 AS gross_billions"
    return records(data_dir, f"WITH {CLEAN_CTE} SELECT {columns} FROM clean")


def drop_null_rows(rows, *columns):
    return [row for row in rows if all(row[column] is not None for column in columns)]


def f_survival_function(f_stat, numerator_dof, denominator_dof):
    """Return the F distribution's upper tail probability, integrating its density over an angle."""

    def integrate_from(start):
        nodes, weights = np.polynomial.legendre.leggauss(20)
        edges = np.linspace(start, math.pi / 2, 501)
        half_width = (edges[1] - edges[0]) / 2
        angle = edges[:-1, None] + half_width * (nodes + 1)
        return half_width * (np.exp(log_density(angle) - log_peak) @ weights).sum()

    def log_density(angle):
        log_sin = np.log(np.sin(angle))
        log_cos = np.log(np.cos(angle))
        return (numerator_dof - 1) * log_sin + (denominator_dof - 1) * log_cos

    log_peak = log_density(math.atan(math.sqrt(numerator_dof / denominator_dof)))
    start = math.atan(math.sqrt(f_stat * numerator_dof / denominator_dof))
    return max(float(integrate_from(start) / integrate_from(0.0)), 2.2e-16)


def summarize_errors(errors):
    """Return the MAE, the RMSE and the percentages of errors within 0.5 and 1."""
    if not len(errors):
        return [None] * 4
    abs_errors = np.abs(errors)
    percentages = [
        100 * float(np.mean(abs_errors <= threshold)) for threshold in (0.5, 1.0)
    ]
    return [float(abs_errors.mean()), math.sqrt(np.mean(abs_errors**2)), *percentages]


class DenseLeastSquares:
    """Regresses the rating on ``predictors`` using Gram-Schmidt, skipping collinear columns."""

    def __init__(self, rows, predictors):
        self.rows = drop_null_rows(rows, "imdb_rating", *predictors)
        self.n = len(self.rows)
        self.levels = {
            name: sorted({row[name] for row in self.rows})
            for name in predictors
            if isinstance(self.rows[0][name], str)
        }
        self.terms = [(None, None)] + [
            (name, level)
            for name in predictors
            for level in self.levels.get(name, [None] * 2)[1:]
        ]
        design = self.design(self.rows)
        y = np.array([row["imdb_rating"] for row in self.rows])

        self.kept, basis = [], np.empty((self.n, 0))
        for index, column in enumerate(design.T):
            residual = column - basis @ (basis.T @ column)
            residual -= basis @ (basis.T @ residual)
            if np.linalg.norm(residual) > 1e-12 * np.linalg.norm(column):
                self.kept.append(index)
                basis = np.column_stack([basis, residual / np.linalg.norm(residual)])

        r_inverse = np.linalg.inv(np.triu(basis.T @ design[:, self.kept]))
        self.estimates = r_inverse @ (basis.T @ y)
        self.residuals = y - basis @ (basis.T @ y)
        self.spreads = np.square(r_inverse).sum(axis=1)
        self.predictors = len(self.kept) - 1
        self.degrees = self.n - len(self.kept)
        self.is_unique = len(self.kept) == len(self.terms)
        self.rss = float(self.residuals @ self.residuals)
        self.tss = float(np.square(y - y.mean()).sum())

    def design(self, rows):
        def encode_term(row, name, level):
            return (
                1
                if name is None
                else row[name] if level is None else row[name] == level
            )

        encoded_rows = [
            [encode_term(row, *term) for term in self.terms] for row in rows
        ]
        return np.array(encoded_rows, dtype=float).reshape(len(rows), len(self.terms))

    def knows(self, row):
        return all(row[name] in levels for name, levels in self.levels.items())

    def predict(self, rows):
        return self.design(rows)[:, self.kept] @ self.estimates

    def errors(self, rows):
        return np.array([row["imdb_rating"] for row in rows]) - self.predict(rows)

    @property
    def r2(self):
        return 1 - self.rss / self.tss

    @property
    def adj_r2(self):
        return 1 - (1 - self.r2) * (self.n - 1) / self.degrees

    def f_test(self, reduced_rss, num_added_terms):
        if not num_added_terms:
            return None, None
        f_stat = (reduced_rss - self.rss) / num_added_terms / (self.rss / self.degrees)
        return f_stat, f_survival_function(f_stat, num_added_terms, self.degrees)

    def coefficient_rows(self):
        stats_by_index = dict(
            zip(self.kept, zip(self.estimates.tolist(), self.spreads))
        )
        for index, (name, level) in enumerate(self.terms):
            term = (
                "(Intercept)"
                if name is None
                else name if level is None else f"{name}={level}"
            )
            if index not in stats_by_index:
                yield term, self.n, None, None, None, None
                continue
            estimate, unscaled_variance = stats_by_index[index]
            std_error = math.sqrt(unscaled_variance * self.rss / self.degrees)
            t_value = estimate / std_error
            yield term, self.n, estimate, std_error, t_value, f_survival_function(
                t_value**2, 1, self.degrees
            )
