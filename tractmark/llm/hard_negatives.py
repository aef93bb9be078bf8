"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Positives and negatives come from one exact search for the best rows within bands of scores. A row's
one-bit code encloses its score in an interval, and the row is scored in whole numbers only if that
interval reaches into a band. An anchor visits one block first, and what it finds there raises the
floors of its bands. It then looks for positives only in the blocks of its own label, and for negatives
only in those blocks of near rows whose interval, taken as a whole, still reaches a band.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractmark.functions.basics import aliased_columns, with_columns
from tractmark.llm.batches import lists_to_matrix, matrix_to_lists
from tractmark.llm.interval_codes import Codes, IntervalCodes
from tractmark.llm.tables import Workspace, bounded_sample
from tractmark.llm.vector_blocks import (
    PivotBlockIndex,
    explode_to_other_blocks,
    search_tiles,
)
from tractmark.llm.vectors import (
    GREATEST_LONG,
    LEAST_LONG,
    count_and_width,
    limit_duplicate_vectors,
    fixed_point,
)
from tractmark.operators.joins import broadcast_if_small

_FIRST_SCORED, _BATCH_GROWTH = 64, 8
_ENCODED_SCHEMA = "vec_id long, label long, vector array<long>, code array<long>, measures array<double>"
_RESULT_COLUMNS = ["query_id", "band", "vec_id", "score"]


def mine_hard_negatives(
    embeddings: DataFrame,
    anchor_ids: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 3,
    band_percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    block_rows: int = 8192,
    pivot_sample: int = 16_384,
) -> DataFrame:
    """For each anchor's best positives, the best negatives that score within a band below them.

    ``embeddings`` has ``vec_id``, ``embedding`` and a whole-number ``label``; ``anchor_ids`` names some
    by ``vec_id``. Components become ``floor(scale * x)``, so scores are exact inner products, held
    within 64 bits. Higher scores come first, and ties go to the smaller id. Positives are the first
    other rows of the anchor's label. Negatives are the first rows of another label that score from
    ``band_percent[0]`` to ``band_percent[1]`` percent of the positive; one below zero thus has none.
    A task meets about ``block_rows`` rows with as many anchors at a time. Which rows share a block is
    learned from at most ``pivot_sample`` of them, and has no say in the result.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows with a null id, label or vector, or a null or non-finite component, take
    no part. A shorter vector counts as padded with zeros. Of rows that share an id, the least by label
    and vector counts. Other columns are ignored, and no rows give no rows.
    """
    with Workspace(embeddings.sparkSession) as workspace:
        usable = workspace.stage(_prepare_embeddings(embeddings, scale))
        anchors = usable.join(anchor_ids.select("vec_id"), "vec_id", "semi")
        anchors = workspace.stage(anchors.withColumnRenamed("vec_id", "query_id"))
        n_rows, width = count_and_width(usable)
        coder = IntervalCodes(width)
        rivals = limit_duplicate_vectors(usable, max(n_positives + 1, n_negatives))
        rows = workspace.stage(
            rivals.mapInArrow(partial(_append_codes, coder=coder), _ENCODED_SCHEMA)
        )
        search = _BandSearch(workspace, anchors, coder, block_rows)

        any_score = aliased_columns(
            band="0L", low=f"{LEAST_LONG}L", high=f"{GREATEST_LONG}L"
        )
        by_label = _LabelBlocks(rows, n_rows, block_rows, workspace)
        positives = search.best(
            anchors.select("query_id", *any_score),
            n_positives,
            by_label,
            same_label=True,
        )
        positives = positives.selectExpr(
            "query_id", "vec_id AS band", "score AS positive_score"
        )

        low, high = (
            f"CAST(positive_score AS DECIMAL(19)) * {percent} / 100"
            for percent in band_percent
        )
        limits = aliased_columns(
            low=_clamp_to_long(f"ceil({low})"), high=_clamp_to_long(f"floor({high})")
        )
        sample = bounded_sample(
            rows.select("vec_id", "vector"), "vec_id", pivot_sample
        )["vector"]
        by_place = PivotBlockIndex(
            rows, lists_to_matrix(sample, width).astype(float), block_rows, workspace
        )
        bands = positives.select("query_id", "band", *limits)
        negatives = search.best(bands, n_negatives, by_place, same_label=False)
        return workspace.keep(
            negatives.join(positives, ["query_id", "band"]).selectExpr(
                "query_id AS anchor_id",
                "band AS positive_id",
                "rank",
                "vec_id AS negative_id",
                "positive_score",
                "score AS negative_score",
            )
        )


class _LabelBlocks:
    """Blocks as :class:`NearBlocks` has them, but by label: rare ones share a block, common ones get many."""

    def __init__(
        self, vectors: DataFrame, n_rows: int, block_rows: int, workspace: Workspace
    ):
        self._pool = f"pmod(xxhash64(label), {math.ceil((n_rows + 1) / block_rows)})"
        blocks = aliased_columns(
            first="shiftleft(pool, 31)", n_blocks=f"ceil(count / {block_rows})"
        )
        pools = (
            vectors.groupBy(*aliased_columns(pool=self._pool))
            .count()
            .select("pool", *blocks)
        )
        self._pools = broadcast_if_small(workspace.stage(pools))
        self.rows = self._with(
            vectors, block="first + pmod(xxhash64(vec_id), n_blocks)"
        )

    def with_home(self, anchors: DataFrame) -> DataFrame:
        return self._with(anchors, home="first + pmod(xxhash64(query_id), n_blocks)")

    def with_ranges(self, anchors: DataFrame) -> DataFrame:
        return self._with(
            anchors, ranges="array(struct(first, first + n_blocks - 1 AS last))"
        )

    def _with(self, rows: DataFrame, **columns: str) -> DataFrame:
        pooled = with_columns(rows, pool=self._pool).join(self._pools, "pool")
        return pooled.select(*rows.columns, *aliased_columns(**columns))


@dataclass
class _BandSearch:
    workspace: Workspace
    anchors: DataFrame
    coder: IntervalCodes
    block_rows: int

    def best(
        self,
        bands: DataFrame,
        k: int,
        blocks: PivotBlockIndex | _LabelBlocks,
        same_label: bool,
    ) -> DataFrame:
        """The ``k`` first rows from ``low`` to ``high`` for each anchor and ``band``, with their ``rank``."""
        stage = self.workspace.stage
        schema = ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
        search = partial(_search_tile, coder=self.coder, k=k, same_label=same_label)

        def found_by(visits: DataFrame) -> DataFrame:
            return search_tiles(
                visits, blocks.rows, search, schema, self.block_rows, self.workspace
            )

        def ranked(found: DataFrame) -> DataFrame:
            rank = "row_number() OVER (PARTITION BY query_id, band ORDER BY score DESC, vec_id) AS rank"
            return stage(found.selectExpr("*", rank).filter(f"rank <= {k}"))

        asking = stage(
            blocks.with_home(self.anchors).join(
                _collect_anchor_bands(bands), "query_id"
            )
        )
        at_home = ranked(found_by(with_columns(asking, block="home")))
        floors = bands.join(at_home.filter(f"rank = {k}"), ["query_id", "band"], "left")
        raised = _collect_anchor_bands(with_columns(floors, low="greatest(low, score)"))
        asking = stage(
            blocks.with_ranges(
                asking.drop("bands", "low", "high").join(raised, "query_id")
            )
        )
        return ranked(
            found_by(explode_to_other_blocks(asking)).union(
                at_home.select(*_RESULT_COLUMNS)
            )
        )


class EncodedBlock:
    """A block of integer vectors with their codes. ``n_scored`` counts the exact products taken."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, codes: Codes, coder: IntervalCodes
    ):
        self._ids = ids
        self._vectors = vectors
        self._narrow = vectors.astype(np.int32)
        self._coder = coder
        self._codes = codes._replace(words=np.asfortranarray(codes.words))
        self._lengths = np.hypot(codes.alignments, codes.residuals)
        self.n_scored = 0

    def search(
        self, anchor: np.ndarray, allowed: np.ndarray, bands: np.ndarray, k: int
    ) -> np.ndarray:
        """Rows of band, id and score: the ``k`` first allowed vectors in each row of band, low and high."""
        estimates, reach = self._coder.intervals(self._codes, anchor)
        least, greatest = (
            np.clip(estimates + sign * reach, -(2.0**63), 2.0**63) for sign in (-1, 1)
        )
        floors, ceilings = bands[:, 1:2], bands[:, 2:]
        waiting = np.flatnonzero(allowed)
        batch = _FIRST_SCORED
        ids, scores = self._ids[:0], self._ids[:0]
        while len(
            waiting := waiting[
                _find_overlapping_intervals(
                    least[waiting], greatest[waiting], floors, ceilings
                )
            ]
        ):
            if len(waiting) > batch:
                waiting = waiting[np.argpartition(-estimates[waiting], batch)]
            rows = waiting[:batch]
            waiting = waiting[batch:]
            batch = _BATCH_GROWTH * batch
            ids = np.append(ids, self._ids[rows])
            scores = np.append(scores, self._scores(rows, anchor))
            rivals = _find_overlapping_intervals(scores, scores, floors, ceilings)
            ids, scores = ids[rivals], scores[rivals]
            if len(scores) >= k:
                in_band = np.where(
                    (scores >= floors) & (scores <= ceilings), scores, floors
                )
                floors = np.partition(in_band, -k)[:, [-k]]
        rivals = _find_overlapping_intervals(scores, scores, floors, ceilings)
        rivals = rivals[np.lexsort((ids[rivals], ~scores[rivals]))]
        within = (scores[rivals] >= floors) & (scores[rivals] <= ceilings)
        band, place = np.nonzero(within & (within.cumsum(axis=1) <= k))
        return np.column_stack(
            [bands[band, 0], ids[rivals[place]], scores[rivals[place]]]
        )

    def _scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Exact products, in the narrowest integers that the Cauchy-Schwarz inequality allows."""
        self.n_scored += len(rows)
        most = self._lengths[rows] * np.linalg.norm(anchor.astype(float))
        if most.max() < 2.0**30:
            return np.einsum(
                "ij,j->i", self._narrow.take(rows, axis=0), anchor.astype(np.int32)
            )
        scores = self._vectors[rows] @ anchor
        for place in np.flatnonzero(most >= 2.0**62):
            exact = sum(
                map(int.__mul__, self._vectors[rows[place]].tolist(), anchor.tolist())
            )
            scores[place] = min(max(exact, LEAST_LONG), GREATEST_LONG)
        return scores


def _find_overlapping_intervals(
    least: np.ndarray, greatest: np.ndarray, floors: np.ndarray, ceilings: np.ndarray
) -> np.ndarray:
    """The places of the intervals that reach into any band."""
    near = np.flatnonzero((greatest >= floors.min()) & (least <= ceilings.max()))
    if floors.max() <= ceilings.min():
        # Bands that share a score leave no gap between them.
        return near
    return near[((greatest[near] >= floors) & (least[near] <= ceilings)).any(axis=0)]


def _prepare_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    vector = fixed_point(F.col("embedding"), scale).alias("vector")
    rows = embeddings.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), vector
    ).dropna()
    return (
        rows.groupBy("vec_id")
        .agg(*aliased_columns(row="min(struct(label, vector))"))
        .select("vec_id", "row.*")
    )


def _clamp_to_long(number: str) -> str:
    return f"bigint(least(greatest({number}, {LEAST_LONG}L), {GREATEST_LONG}L))"


def _collect_anchor_bands(bands: DataFrame) -> DataFrame:
    """Each anchor's ``bands`` end to end, and the ``low`` and ``high`` that enclose them all."""
    listed = aliased_columns(
        bands="flatten(collect_list(array(band, low, high)))",
        low="min(low)",
        high="max(high)",
    )
    return bands.filter("low <= high").groupBy("query_id").agg(*listed)


def _append_codes(
    batches: Iterator[pa.RecordBatch], coder: IntervalCodes
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, *measures = coder.encode(lists_to_matrix(batch["vector"], coder.width))
        coded = batch.append_column("code", matrix_to_lists(words.view(np.int64)))
        yield coded.append_column(
            "measures", matrix_to_lists(np.column_stack(measures))
        )


def _search_tile(
    anchors: pa.Table, rows: pa.Table, coder: IntervalCodes, k: int, same_label: bool
) -> pa.Table:
    ids = rows["vec_id"].to_numpy()
    labels = rows["label"].to_numpy()
    words = lists_to_matrix(rows["code"], coder.n_words).view(np.uint64)
    codes = Codes(words, *lists_to_matrix(rows["measures"], 3).T.copy())
    block = EncodedBlock(
        ids, lists_to_matrix(rows["vector"], coder.width), codes, coder
    )
    found = [np.empty((0, len(_RESULT_COLUMNS)), np.int64)]
    asked = (anchors[name].to_pylist() for name in ("query_id", "label", "bands"))
    for vector, anchor_id, label, bands in zip(
        lists_to_matrix(anchors["vector"], coder.width), *asked
    ):
        allowed = ((labels == label) == same_label) & (ids != anchor_id)
        best = block.search(
            vector, allowed, np.array(bands, np.int64).reshape(-1, 3), k
        )
        found.append(np.insert(best, 0, anchor_id, axis=1))
    return pa.table(list(np.concatenate(found).T), _RESULT_COLUMNS)
