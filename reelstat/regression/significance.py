"""P-values for the F and t statistics of a fitted model, computed on the driver."""

import math

# Smaller p-values are clamped to this floor, as is conventional in statistics packages.
MIN_P_VALUE = 2.2e-16

# Above this many degrees of freedom, rounding error outweighs any change in the distribution.
_MAX_DEGREES_OF_FREEDOM = 1e9


def t_test_p_value(t_value: float | None, dof: int) -> float | None:
    """Return the two-sided p-value of a t statistic, or None if the test is undefined."""
    return None if t_value is None else f_test_p_value(t_value * t_value, 1, dof)


def f_test_p_value(
    f_stat: float | None, numerator_dof: int, denominator_dof: int
) -> float | None:
    """Return the upper-tail p-value of an F statistic, or None if the test is undefined."""
    if f_stat is None or math.isnan(f_stat) or min(numerator_dof, denominator_dof) < 1:
        return None
    a = min(denominator_dof, _MAX_DEGREES_OF_FREEDOM) / 2
    b = numerator_dof / 2
    odds = f_stat * b / a
    if odds <= 0:
        return 1.0
    if math.isinf(odds):
        return MIN_P_VALUE

    # The p-value is the regularized incomplete beta function I_x(a, b) at x = 1 / (1 + odds).
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    scale = math.exp(b * math.log(odds) - (a + b) * math.log1p(odds) - log_beta)
    if odds > (b + 1) / (a + 1):
        p_value = scale / (a * _beta_continued_fraction(a, b, 1 / (1 + odds)))
    else:
        p_value = 1 - scale / (b * _beta_continued_fraction(b, a, odds / (1 + odds)))
    return max(p_value, MIN_P_VALUE)


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Evaluate the continued fraction of Abramowitz and Stegun 26.5.8 by backward recurrence."""
    fraction = 1.0
    for m in range(200 + 4 * math.isqrt(math.ceil(min(a, b))), 0, -1):
        even_term = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd_term = (
            -(a + m - 1) * (a + b + m - 1) * x / ((a + 2 * m - 2) * (a + 2 * m - 1))
        )
        fraction = 1 + odd_term / (1 + even_term / fraction)
    return fraction
