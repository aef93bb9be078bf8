"""Exact quantiles and box plot statistics for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task, and a report by geocoder
has only three groups, so it is used only when the row count is small. Otherwise each target rank is
found by histogram refinement: each pass counts the values per bin, shuffling only the bins, and
keeps the bin that contains the rank. Two or three passes suffice for trillions of values.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tractmark.functions.basics import Sql, array, aliased_columns, struct, with_columns
from tractmark.operators.joins import broadcast_if_small, null_safe_join
from tractmark.sources.scratch import ScratchSpace, stage, stage_if_expensive

# Maximum number of values that a single task sorts.
MAX_ROWS_PER_TASK = 250_000

_N_BINS = 4096
# Errors span many orders of magnitude, so the first bins are logarithmic and later ones linear.
_INITIAL_BIN_SQL = "rint(sign(_value) * log1p(abs(_value)) * 1024)"
_REFINED_BIN_SQL = f"rint(try_divide(_value - _low, _high - _low) * {_N_BINS})"


@dataclass(frozen=True)
class Quantile:
    """The value at position ``1 + p * (n - 1)`` of ``n`` sorted values, interpolated linearly."""

    p: float


Q25 = Quantile(0.25)
MEDIAN = Quantile(0.5)
Q75 = Quantile(0.75)


def summarize(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    measures: Mapping[str, Sql | Quantile],
    weight: Sql = "1L",
    task_limit: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Compute ``measures`` per group, each either a SQL aggregate or a quantile of ``value_col``.

    Quantiles ignore nulls and count each row ``weight`` times. ``df`` may be staged as is, so it
    should contain only the required columns.
    """
    return _summarize_staged(
        stage_if_expensive(df), group_cols, value_col, measures, weight, task_limit
    )


def box_stats(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    task_limit: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Return each group's quartiles, whiskers (extreme values within 1.5 IQR of the box) and outlier count."""
    values = stage_if_expensive(
        df.select(*group_cols, value_col).filter(f"{value_col} IS NOT NULL")
    )
    quartiles = {"q25": Q25, "q50": MEDIAN, "q75": Q75}
    group_quartiles = stage(
        _summarize_staged(values, group_cols, value_col, quartiles, "1L", task_limit)
    )
    fence_offset = "1.5D * (q75 - q25)"
    is_outlier = (
        f"({value_col} < q25 - {fence_offset} OR {value_col} > q75 + {fence_offset})"
    )
    stat_cols = aliased_columns(
        n="count(*)",
        whisker_low=f"min({value_col}) FILTER (WHERE NOT {is_outlier})",
        **{name: f"max({name})" for name in quartiles},
        whisker_high=f"max({value_col}) FILTER (WHERE NOT {is_outlier})",
        n_outliers=f"count_if({is_outlier})",
    )
    return (
        null_safe_join(values, broadcast_if_small(group_quartiles), group_cols)
        .groupBy(*group_cols)
        .agg(*stat_cols)
    )


def _summarize_staged(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    measures: Mapping[str, Sql | Quantile],
    weight: Sql,
    task_limit: int,
) -> DataFrame:
    quantile_probs = {
        name: measure.p
        for name, measure in measures.items()
        if isinstance(measure, Quantile)
    }
    if df.count() <= task_limit:
        percentile_exprs = {
            name: f"percentile({value_col}, {p}D, {weight})"
            for name, p in quantile_probs.items()
        }
        return df.groupBy(*group_cols).agg(
            *aliased_columns(**{**measures, **percentile_exprs})
        )

    values = df.select(
        *group_cols, *aliased_columns(_value=f"double({value_col})", _weight=weight)
    )
    # A global aggregation has no join key, so add a constant one to the staged values.
    keys = list(group_cols) or ["_all"]
    with ScratchSpace(df.sparkSession) as scratch:
        values = values if group_cols else scratch.stage(with_columns(values, _all="0"))
        non_null_values = values.filter("_value IS NOT NULL")
        probabilities = sorted(set(quantile_probs.values()))
        order_stats = stage(
            _order_statistics(non_null_values, keys, probabilities, task_limit, scratch)
        )
    sql_measures = {
        name: sql for name, sql in measures.items() if name not in quantile_probs
    }
    quantile_exprs = {
        name: _interpolate_quantile(p) for name, p in quantile_probs.items()
    }
    aggregates = df.groupBy(*group_cols).agg(
        *aliased_columns(_rows="count(*)", **sql_measures)
    )
    quantiles = order_stats.groupBy(*group_cols).agg(*aliased_columns(**quantile_exprs))
    merged_cols = aliased_columns(
        **{name: f"any_value({name}, true)" for name in measures}
    )
    return (
        aggregates.unionByName(quantiles, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(*merged_cols)
    )


def _interpolate_quantile(p: float) -> Sql:
    lower, upper, fraction = (
        f"{aggregate} FILTER (WHERE _target.p = {p}D)"
        for aggregate in ("min(_low)", "max(_low)", "max(_target.fraction)")
    )
    # Use the same formula as Spark's percentile, so that results also match for infinite values.
    return f"if({lower} = {upper}, {lower}, (1 - {fraction}) * {lower} + {fraction} * {upper})"


def _order_statistics(
    values: DataFrame,
    keys: list[str],
    probabilities: list[float],
    task_limit: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the one or two values that bracket each quantile: a row per ``_target``, its value in ``_low``."""
    targets = array(
        struct(
            p=f"{p}D", fraction=f"{position} % 1", rank=f"{round_func}({position}) + 1"
        )
        for p, position in ((p, f"{p}D * (_total - 1)") for p in probabilities)
        for round_func in ("floor", "ceil")
    )
    initial_bins = (
        _histogram(with_columns(values, _below="0L"), keys, _INITIAL_BIN_SQL)
        .transform(
            with_columns, _total=f"sum(_size) OVER (PARTITION BY {', '.join(keys)})"
        )
        .transform(with_columns, _target=f"explode(array_distinct({targets}))")
    )
    contains_target = "_below < _target.rank AND _target.rank <= _below + _size"
    target_bins = scratch.stage(initial_bins.filter(contains_target).drop("_total"))
    while True:
        max_bin_rows = target_bins.selectExpr(
            "max(_rows) FILTER (WHERE _low < _high)"
        ).first()[0]
        if max_bin_rows is None:
            return target_bins
        bin_values = null_safe_join(
            values, broadcast_if_small(target_bins), keys
        ).filter("_value >= _low AND _value <= _high")
        if max_bin_rows <= task_limit:
            return _histogram(bin_values, [*keys, "_target"], "_value").filter(
                contains_target
            )
        target_bins = scratch.stage(
            _histogram(bin_values, [*keys, "_target"], _REFINED_BIN_SQL).filter(
                contains_target
            )
        )


def _histogram(values: DataFrame, keys: list[str], bin_expr: Sql) -> DataFrame:
    """Return each bin's value range, total weight and the cumulative weight ``_below`` it."""
    bin_stats = aliased_columns(
        _low="min(_value)", _high="max(_value)", _size="sum(_weight)", _rows="count(*)"
    )
    cumulative_weight = (
        f"sum(_size) OVER (PARTITION BY {', '.join(keys)} ORDER BY _low)"
    )
    return (
        values.groupBy(*keys, "_below", *aliased_columns(_bin=bin_expr))
        .agg(*bin_stats)
        .transform(with_columns, _below=f"_below + {cumulative_weight} - _size")
        .drop("_bin")
    )
