"""Student's t quantiles, which Spark SQL lacks, for the confidence intervals of a few model fits."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tractmark.functions.basics import Sql
from tractmark.schemas import DOUBLE

# At or above this threshold, the expansion around the normal quantile is accurate to twelve digits.
_LARGE_DEGREES_OF_FREEDOM = 2000
_BISECTION_ITERATIONS = 60


def critical_t(dof: Sql, confidence_level: float) -> Column:
    """Return the two-sided critical t value; null if the degrees of freedom ``dof`` are below 1."""

    def quantiles(values: pd.Series) -> pd.Series:
        return values.map(
            lambda value: (
                two_sided_quantile(int(value), confidence_level)
                if value >= 1
                else math.nan
            )
        )

    return F.pandas_udf(quantiles, DOUBLE)(F.expr(dof))


def two_sided_quantile(dof: int, confidence_level: float) -> float:
    """Return t such that ``P(|T| < t) = confidence_level`` (Abramowitz and Stegun, 26.7.3 to 26.7.5)."""
    if dof >= _LARGE_DEGREES_OF_FREEDOM:
        z = NormalDist().inv_cdf((1 + confidence_level) / 2)
        terms = [z, (z**3 + z) / 4, (5 * z**5 + 16 * z**3 + 3 * z) / 96]
        terms.append((3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384)
        return sum(term / dof**power for power, term in enumerate(terms))
    low, high = 0.0, math.pi / 2
    for _ in range(_BISECTION_ITERATIONS):
        angle = (low + high) / 2
        low, high = (
            (angle, high)
            if _central_probability(angle, dof) < confidence_level
            else (low, angle)
        )
    return math.sqrt(dof) * math.tan(low)


def _central_probability(angle: float, dof: int) -> float:
    """Return the probability that ``|T|`` is below ``sqrt(dof) * tan(angle)``."""
    powers = np.arange(dof % 2, dof - 1, 2)
    weights = np.cumprod((powers - 1).clip(1) / powers.clip(1))
    series = math.sin(angle) * (weights @ math.cos(angle) ** powers)
    return 2 * (angle + series) / math.pi if dof % 2 else series
