"""Kernel density estimates and regression splines for plots, computed from Spark aggregates."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tractmark.functions.basics import Sql, array, aliased_columns, with_columns
from tractmark.functions.student import critical_t
from tractmark.operators.joins import broadcast_if_small, null_safe_join
from tractmark.operators.quantiles import Q25, Q75, summarize
from tractmark.schemas import DOUBLE
from tractmark.sources.scratch import stage

# Knots of the natural cubic spline, as fractions of the range of x. They are denser at the low end,
# where most confidence scores fall. Six knots allow at most four turning points.
_KNOTS = (0.0, 0.04, 0.1, 0.2, 0.45, 1.0)
_NEGLIGIBLE_DENSITY = "1e-12"


def kernel_density(df: DataFrame, value_col: str, grid_points: int = 512) -> DataFrame:
    """Compute a Gaussian KDE of ``value_col`` on a uniform grid over its range, using Silverman's bandwidth.

    Values are pre-aggregated into counts, so the kernel is evaluated once per distinct value. Returns
    an empty DataFrame if there are fewer than two distinct values.
    """
    counts = stage(
        df.where(f"{value_col} IS NOT NULL")
        .groupBy(*aliased_columns(x=f"double({value_col})"))
        .count()
    )
    measures = {"n": "sum(count)", "mean": "try_divide(sum(count * x), sum(count))"}
    measures |= {"low": "min(x)", "high": "max(x)", "q25": Q25, "q75": Q75}
    stats = summarize(counts, [], "x", measures, weight="count").first()
    if stats.low == stats.high:
        schema = f"grid_no int, {value_col} double, density double, bandwidth double"
        return df.sparkSession.createDataFrame([], schema)

    sum_of_squares = counts.selectExpr(
        f"sum(count * pow(x - ({stats.mean!r}D), 2))"
    ).first()[0]
    stddev = math.sqrt(sum_of_squares / (stats.n - 1))
    bandwidth = (
        0.9 * (min(stddev, (stats.q75 - stats.q25) / 1.34) or stddev) * stats.n**-0.2
    )
    position = (
        f"{stats.low!r}D + grid_no * {stats.high - stats.low!r}D / {grid_points - 1}"
    )
    kernel = f"exp(-pow(({position} - x) / {bandwidth!r}D, 2) / 2)"
    density = f"sum(count * {kernel}) / {stats.n * bandwidth * math.sqrt(math.tau)!r}D"
    output_columns = {
        value_col: position,
        "density": f"if({density} < {_NEGLIGIBLE_DENSITY}, 0D, {density})",
        "bandwidth": f"{bandwidth!r}D",
    }
    grid = with_columns(counts, grid_no=f"explode(sequence(0, {grid_points - 1}))")
    return grid.groupBy("grid_no").agg(*aliased_columns(**output_columns))


def smooth_curve(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Return ``n``, ``mean_y`` and the least-squares spline value ``fitted`` per group and distinct ``x``.

    Spark aggregates the normal equations; only the resulting 6x6 system is solved in Python.
    """
    return _fit_splines(df, by, x, y).select(*by, x, "n", "mean_y", "fitted")


def smooth_band(
    df: DataFrame, by: Sequence[str], x: str, y: str, level: float = 0.95
) -> DataFrame:
    """Return the ``fitted`` values of :func:`smooth_curve` with their pointwise confidence ``margin``.

    ``n`` is the row count of the whole group. The margin is null if there are too few rows to estimate the variance.
    """
    curve = stage(_fit_splines(df, by, x, y))
    totals = aliased_columns(
        _total="sum(n)",
        _degrees=f"sum(n) - least(count(*), {len(_KNOTS)})",
        _residuals="sum(n * (_variance + pow(mean_y - fitted, 2)))",
    )
    residual_stats = stage(
        curve.groupBy(*by).agg(*totals).withColumn("_t", critical_t("_degrees", level))
    )
    # Clamp leverage to its theoretical bounds, which rounding in a near-singular system could violate.
    leverage = "least(greatest(_leverage, 1 / _total), 1 / n)"
    margin = f"_t * sqrt({leverage} * try_divide(_residuals, _degrees))"
    band = with_columns(
        null_safe_join(curve, broadcast_if_small(residual_stats), by), margin=margin
    )
    return band.select(*by, x, *aliased_columns(n="_total"), "fitted", "margin")


def _fit_splines(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    moments = aliased_columns(
        n="count(*)", mean_y=f"avg({y})", _variance=f"var_pop({y})"
    )
    means = stage(df.groupBy(*by, x).agg(*moments))
    ranges = means.groupBy(*by).agg(
        *aliased_columns(_low=f"double(min({x}))", _high=f"max({x})")
    )
    terms = _spline_basis("_share")
    design = (
        null_safe_join(means, broadcast_if_small(ranges), by)
        .transform(
            with_columns, _share=f"coalesce(try_divide({x} - _low, _high - _low), 0)"
        )
        .transform(with_columns, _terms=array(terms))
    )
    columns = [f"_terms[{i}]" for i in range(len(terms))]
    sums = array(
        f"sum(n * {left} * {right})"
        for left in columns
        for right in [*columns, "mean_y"]
    )
    solve_udf = F.pandas_udf(_solve_normal_equations, ArrayType(DOUBLE))
    fits = design.groupBy(*by).agg(solve_udf(F.expr(sums)).alias("_solution"))
    fitted, *whitened = (
        " + ".join(
            f"{column} * _solution[{row * len(columns) + i}]"
            for i, column in enumerate(columns)
        )
        for row in range(len(columns) + 1)
    )
    leverage = " + ".join(f"pow({term}, 2)" for term in whitened)
    curve = null_safe_join(design, broadcast_if_small(fits), by)
    return curve.select(
        *means.columns, *aliased_columns(fitted=fitted, _leverage=leverage)
    )


def _spline_basis(x: Sql) -> list[Sql]:
    """Return the natural cubic spline basis: intercept, linear and truncated cubic terms."""

    def truncated_cubic(knot: float) -> Sql:
        return f"pow(greatest({x} - {knot}D, 0), 3) / {_KNOTS[-1] - knot}D"

    return [
        "1D",
        x,
        *(
            f"{truncated_cubic(knot)} - {truncated_cubic(_KNOTS[-2])}"
            for knot in _KNOTS[:-2]
        ),
    ]


def _solve_normal_equations(systems: pd.Series) -> pd.Series:
    """Return each system's coefficients, followed by the rows of a square root of its pseudo-inverse."""

    def solve(sums: np.ndarray) -> np.ndarray:
        system = sums.reshape(len(_KNOTS), -1)
        # With few distinct x values the system is singular, and all of its solutions fit equally well.
        coefficients, _, rank, singular_values = np.linalg.lstsq(
            system[:, :-1], system[:, -1]
        )
        pinv_root = np.zeros((len(_KNOTS), len(_KNOTS)))
        pinv_root[:rank] = np.linalg.svd(system[:, :-1]).Vh[:rank] / np.sqrt(
            singular_values[:rank, None]
        )
        return np.append(coefficients, pinv_root)

    return systems.map(solve)
