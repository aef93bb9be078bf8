"""Data mixing with source weights that vary over training, using only DataFrame operations.

A source's schedule lists its weight at evenly spaced times from the start to the end of training, and
is linearly interpolated in between. The schedule's integral sets the source's share of all words, and
the integral up to a given time is its cumulative demand for words at that time. Its documents are
shuffled and repeated each epoch, and each is scheduled at the time when demand reaches its midpoint.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractmark.functions.basics import Sql, array, aliased_columns, with_columns
from tractmark.llm.tables import (
    Workspace,
    document_key,
    packed,
    unpacked,
    with_exclusive_cumsum,
)
from tractmark.operators.joins import skew_join

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the documents' sources, sorted by code point with nulls last."""
    schedules_sql = array(
        array(f"{float(weight)}D" for weight in weights) for weights in schedules
    )
    with Workspace(documents.sparkSession) as workspace:
        sources = documents.select("source").distinct()
        ranked = with_exclusive_cumsum(
            sources, "rank", F.lit(1), [F.asc_nulls_last("source")], workspace
        )
        assigned = ranked.selectExpr(
            "source", f"{schedules_sql}[int(rank % {len(schedules)})] AS weights"
        )
        return workspace.keep(assigned)


class Curriculum:
    """A training mix of ``documents``, weighted by ``schedules`` (one ``source``, ``weights`` row per source).

    The mix contains ``budget`` times the corpus word count. Each source is capped at ``max_epochs``
    times its own word count, and any excess is redistributed to the other sources by weight. Documents
    are never split or truncated, so a source misses its target by at most half a document.

    Words are delimited by ASCII whitespace. A null source is treated like any other, a source without
    a schedule contributes nothing, and null and negative weights count as 0. Null texts and texts with
    no words have size 0 and are never sampled. Duplicate rows and rows with a null id count as separate
    documents. Ties are broken by a hash seeded with ``seed``, so results are deterministic. Other
    columns are ignored, and empty input produces empty output.
    """

    def __init__(
        self,
        documents: DataFrame,
        schedules: DataFrame,
        budget: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
    ):
        self._documents = documents
        sizes = documents.select(
            document_key().alias("doc"),
            F.struct("source").alias("origin"),
            F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0))
            .cast("long")
            .alias("size"),
            F.monotonically_increasing_id().alias("row_no"),
        )
        random_order = ["origin", F.xxhash64("doc", F.lit(seed)), "doc", "row_no"]
        time_order = ["time", "doc", "epoch", "origin", "row_no"]
        with Workspace(documents.sparkSession) as workspace:
            sizes = workspace.stage(sizes)
            sources = workspace.stage(_integrate_schedules(sizes, schedules, workspace))
            sources = with_columns(
                sources, target=_solve_target_words(sources, budget, max_epochs)
            )
            queued = workspace.stage(
                with_exclusive_cumsum(
                    sizes, "offset", F.col("size"), random_order, workspace
                )
            )
            self._queued = workspace.keep(
                skew_join(queued, sources, "origin", "row_no")
            )
            draws = workspace.stage(_draws(self._queued, max_epochs))
            draws = with_exclusive_cumsum(
                draws, "position", F.col("size"), time_order, workspace
            )
            self._draws = workspace.keep(draws)

    def draws(self) -> DataFrame:
        """Return one row per document draw, with its ``epoch``, ``time`` (0 to 1) and ``position`` in words."""
        return self._draws.select(
            "doc.doc_id", "origin.source", "size", "epoch", "time", "position"
        )

    def usage(self) -> DataFrame:
        """Return one row per document, with its source's size and target, words ``taken`` and ``positions``."""
        aggregations = aliased_columns(
            taken="sum(size)", positions="sort_array(collect_list(position))"
        )
        doc_usage = self._queued.join(
            self._draws.groupBy("row_no").agg(*aggregations), "row_no", "left"
        )
        totals = aliased_columns(
            taken="coalesce(taken, 0)", positions="coalesce(positions, array())"
        )
        return doc_usage.select(
            "doc.doc_id", "size", "source_size", "target", *totals, "origin.source"
        )

    def in_training_order(self) -> DataFrame:
        """Return the documents with their original columns, one row per draw, globally sorted by position."""
        rows = with_columns(
            packed(self._documents), origin="struct(row.source AS source)"
        )
        draws = self._draws.select("doc", "origin", "position")
        return unpacked(
            rows.dropDuplicates(["doc", "origin"])
            .join(draws, ["doc", "origin"])
            .sort("position")
        )


def _integrate_schedules(
    sizes: DataFrame, schedules: DataFrame, workspace: Workspace
) -> DataFrame:
    """Compute each source's size, word offset and cumulative schedule integral (``areas``) at each weight."""
    sources = sizes.groupBy("origin").agg(*aliased_columns(source_size="sum(size)"))
    sources = with_exclusive_cumsum(
        sources, "source_offset", F.col("source_size"), ["origin"], workspace
    )
    padded_weights = "if(size(weights) > 1, weights, array_repeat(get(weights, 0), 2))"
    append_area = "(areas, step) -> array_append(areas, areas[step] + (weights[step] + weights[step + 1]) / 2)"
    return (
        sources.join(
            schedules.selectExpr("struct(source) AS origin", "weights"),
            "origin",
            "left",
        )
        .transform(
            with_columns,
            weights=f"transform({padded_weights}, weight -> greatest(double(weight), 0D))",
        )
        .transform(with_columns, n_steps="size(weights) - 1")
        .transform(
            with_columns,
            areas=f"reduce(sequence(0, n_steps - 1), array(0D), {append_area})",
        )
        .transform(with_columns, weight="areas[n_steps] / n_steps")
    )


def _solve_target_words(sources: DataFrame, budget: float, max_epochs: int) -> Sql:
    """Solve for source targets by water-filling: raise words per unit weight until no new source hits its cap."""
    cap = f"{max_epochs} * source_size"
    words_per_weight = 0.0
    n_capped = -1
    while True:
        is_capped = f"{cap} <= {words_per_weight!r}D * weight"
        totals = aliased_columns(
            n_full=f"count_if({is_capped})",
            words=f"{budget!r}D * sum(source_size) - sum(if({is_capped}, {cap}, 0))",
            # Sum as decimal so that the result does not depend on row order.
            weight=f"double(sum(cast(if({is_capped}, 0, weight) AS decimal(38, 18))))",
        )
        remaining = sources.agg(*totals).first()
        if remaining.n_full <= n_capped or not remaining.weight:
            return f"least(double({cap}), {words_per_weight!r}D * weight)"
        words_per_weight = remaining.words / remaining.weight
        n_capped = remaining.n_full


def _draws(queued: DataFrame, max_epochs: int) -> DataFrame:
    """Schedule draws by inverting each source's cumulative demand, which is piecewise quadratic in time."""
    step_index = (
        "size(filter(slice(areas, 2, n_steps - 1), reached -> reached <= area))"
    )
    weight_at_draw = "sqrt(greatest(0D, pow(weights[step], 2) + 2 * (weights[step + 1] - weights[step]) * rest))"
    step_fraction = (
        f"zeroifnull(try_divide(2 * rest, weights[step] + {weight_at_draw}))"
    )
    return (
        queued.filter("size > 0")
        .transform(with_columns, epoch=f"explode(sequence(0, {max_epochs - 1}))")
        .transform(
            with_columns,
            demand="epoch * source_size + offset - source_offset + size / 2",
        )
        .filter("demand < target")
        .transform(with_columns, area="demand / target * areas[n_steps]")
        .transform(with_columns, step=step_index)
        .transform(with_columns, rest="area - areas[step]")
        .transform(with_columns, time=f"(step + {step_fraction}) / n_steps")
        .select("doc", "row_no", "origin", "size", "epoch", "time")
    )
