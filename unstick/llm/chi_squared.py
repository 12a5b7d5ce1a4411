"""Chi-squared distribution functions using the Wilson-Hilferty (cube root) normal approximation."""

from __future__ import annotations

import math
from statistics import NormalDist


def chi_squared_cdf(value: float, dof: float, noncentrality: float = 0.0) -> float:
    """Return P(X <= value). A noncentral X is approximated by a scaled central one with equal mean and variance."""
    mean = dof + noncentrality
    variance = 2 * (dof + 2 * noncentrality) / (9 * mean**2)
    return (
        math.erfc((1 - variance - math.cbrt(value / mean)) / math.sqrt(2 * variance))
        / 2
    )


def chi_squared_quantile(probability: float, dof: float) -> float:
    if probability == 1:
        return math.inf
    variance = 2 / (9 * dof)
    return dof * NormalDist(1 - variance, math.sqrt(variance)).inv_cdf(probability) ** 3
