"""Near-duplicate embedding detection with binary-code filtering and double-precision verification.

Each distinct vector is a member of its nearest centroid's cell, and small cells are packed into buckets
(the ``district`` column). A vector's code probes its own and any later bucket containing a cell that the
triangle inequality cannot prune. Cosine estimates and their confidence bounds show whether any member
can meet the threshold. Only then is the probe's full vector joined in, and only candidate pairs are
verified. Large buckets are split into tiles, which emit counts and a union-find forest instead of pairs.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tractmark.functions.basics import aliased_columns, with_columns
from tractmark.llm.batches import flatten, lists_to_matrix, matrix_to_binaries
from tractmark.llm.binary_codes import BinaryCodes
from tractmark.llm.tables import Workspace, bounded_sample
from tractmark.llm.union_find import find_components, union_sets
from tractmark.llm.vectors import count_and_width, is_finite
from tractmark.operators.joins import skew_join, create_broadcast_table

_CHUNK_ROWS = 512
_SAMPLE_ROWS_PER_CELL = 8
_KMEANS_ITERATIONS = 5
_FLOAT32_TOLERANCE = 1e-4


def vector_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    confidence: float = 4.5,
    sample_rows: int = 32_768,
    block_rows: int = 2048,
) -> DataFrame:
    """Link near-duplicate vectors in ``embedding`` with a cosine similarity of at least ``threshold``.

    Returns, for every row, ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id``
    (minimum id in its connected component) and ``kept`` (whether the row has that id). No pair below
    the threshold is linked. A pair above it is missed only if its estimate is ``confidence`` standard
    errors too low. Centroids are fitted on at most ``sample_rows`` vectors, which also limits the cell
    count to an eighth of that. Cells affect only performance: if none can be pruned, as with
    high-dimensional, uniformly distributed vectors, every pair is estimated.

    Null, empty and zero vectors, and those with a null or non-finite component, are never linked.
    Shorter vectors are zero-padded. Duplicate rows link to each other. A null id is the minimum only
    if all ids in the component are null. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vector = F.col("embedding")
    is_valid = is_finite(vector) & F.exists(vector, lambda value: value != 0)
    fingerprint = F.when(
        is_valid, F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector))
    )
    rows = embeddings.select(
        "vec_id", fingerprint.alias("fingerprint"), vector.alias("vector")
    )
    with Workspace(embeddings.sparkSession) as workspace:
        dedup_aggs = aliased_columns(
            vector="first(vector)", copies="count(*)", least_id="min(vec_id)"
        )
        deduplicated = (
            rows.filter("fingerprint IS NOT NULL")
            .groupBy("fingerprint")
            .agg(*dedup_aggs)
        )
        deduplicated = workspace.stage(
            deduplicated.withColumn("node", F.monotonically_increasing_id())
        )
        centroids = _fit_centroids(deduplicated, sample_rows)
        quantizer = BinaryCodes(centroids.shape[1])
        index = _CentroidIndex(centroids, quantizer, threshold, confidence)
        links = _find_links(deduplicated, index, block_rows, workspace)

        roots = find_components(links.selectExpr("node AS a", "root AS b"), workspace)
        link_counts = links.groupBy("node").agg(
            *aliased_columns(partners="sum(partners)")
        )
        nodes = (
            deduplicated.drop("vector")
            .join(roots, "node", "left")
            .join(link_counts, "node", "left")
        )
        nodes = workspace.stage(with_columns(nodes, root="coalesce(root, node)"))
        nodes = skew_join(
            nodes,
            nodes.groupBy("root").agg(*aliased_columns(first_id="min(least_id)")),
            "root",
            "node",
        )
        joined = skew_join(
            workspace.stage(rows.drop("vector")), nodes, "fingerprint", "vec_id", "left"
        )
        output_cols = aliased_columns(
            n_links="zeroifnull(partners) + zeroifnull(copies - 1)",
            component_id="coalesce(first_id, vec_id)",
            kept="coalesce(first_id, vec_id) <=> vec_id",
        )
        return workspace.keep(joined.select("vec_id", *output_cols))


@dataclass(frozen=True)
class _CellBounds:
    """Each cell's bucket, and the minimum cosine with its centroid needed to match any of its members."""

    districts: np.ndarray
    least_cosines: np.ndarray


@dataclass(frozen=True)
class _CentroidIndex:
    centroids: np.ndarray
    codes: BinaryCodes
    threshold: float
    confidence: float

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each vector's binary code, correction factor, cell and cosine with the cell's centroid."""
        for batch in batches:
            for start in range(0, len(batch), _CHUNK_ROWS):
                chunk = batch.slice(start, _CHUNK_ROWS)
                unit_vectors = _l2_normalize(self._vectors(chunk))
                codes, factors = self.codes.encode(unit_vectors)
                cosines = unit_vectors @ self.centroids.T
                yield (
                    chunk.append_column("code", matrix_to_binaries(codes))
                    .append_column("factor", pa.array(factors))
                    .append_column("cell", pa.array(cosines.argmax(axis=1)))
                    .append_column("cosine", pa.array(cosines.max(axis=1)))
                )

    def visit(
        self, batches: Iterator[pa.RecordBatch], cells: _CellBounds
    ) -> Iterator[pa.RecordBatch]:
        """Emit each vector's code once for every bucket at or after ``home`` that may contain a match."""
        buckets, first_cells = np.unique(cells.districts, return_index=True)
        for batch in batches:
            for start in range(0, len(batch), _CHUNK_ROWS):
                chunk = batch.slice(start, _CHUNK_ROWS)
                in_range = (
                    _l2_normalize(self._vectors(chunk)) @ self.centroids.T
                    >= cells.least_cosines
                )
                # The bound holds for both endpoints of a link, so probing in one direction is enough.
                is_forward = buckets >= chunk["home"].to_numpy()[:, None]
                row_idx, bucket_idx = np.nonzero(
                    np.logical_or.reduceat(in_range, first_cells, axis=1) & is_forward
                )
                probes = chunk.drop_columns("vector").take(row_idx)
                yield probes.append_column("district", pa.array(buckets[bucket_idx]))

    def screen(self, probes: pa.Table, members: pa.Table) -> pa.Table:
        """Return the probes whose code may meet the threshold with at least one bucket member."""
        candidate_rows = [rows for rows, _, _ in self._plausible(probes, members)]
        return probes.select(["node", "district"]).take(
            np.concatenate([np.arange(0), *candidate_rows])
        )

    def confirm(self, probes: pa.Table, members: pa.Table) -> pa.Table:
        """Verify candidate pairs and return each linked node with its tile-local root and linked row count."""
        combined = pa.concat_tables(
            [probes.select(members.column_names).cast(members.schema), members]
        )
        vectors = self._vectors(combined)
        nodes = combined["node"].to_numpy()
        copy_counts = combined["copies"].to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        parents = np.arange(len(combined))
        link_counts = np.zeros(len(combined), np.int64)
        for rows, columns, is_candidate in self._plausible(probes, members):
            columns = columns + len(probes)
            cosines = (
                vectors[rows]
                @ vectors[columns].T
                / np.outer(norms[rows], norms[columns])
            )
            is_linked = is_candidate & (cosines >= self.threshold)
            link_counts[rows] += is_linked @ copy_counts[columns]
            link_counts[columns] += copy_counts[rows] @ is_linked
            left, right = np.nonzero(is_linked)
            union_sets(parents, rows[left], columns[right])
        return pa.table(
            {"node": nodes, "root": nodes[parents], "partners": link_counts}
        ).filter(link_counts > 0)

    def _plausible(
        self, probes: pa.Table, members: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield probe indices, member indices and a mask of pairs whose bounds meet the threshold, per chunk."""
        if not (len(probes) and len(members)):
            return
        codes = flatten(probes["code"].combine_chunks())[0].reshape(len(probes), -1)
        factors = probes["factor"].to_numpy()
        probe_nodes = probes["node"].to_numpy()
        unit_vectors = _l2_normalize(self._vectors(members))
        member_nodes = members["node"].to_numpy()
        is_cross_bucket = probes["home"].to_numpy() != probes["district"].to_numpy()
        margins = self.confidence * self.codes.standard_errors(factors, self.threshold)
        cutoffs = self.threshold - margins - _FLOAT32_TOLERANCE
        for start in range(0, len(probes), _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            estimates = self.codes.estimates(codes[chunk], factors[chunk], unit_vectors)
            candidate_idx = np.flatnonzero(estimates.max(axis=1) >= cutoffs[chunk])
            rows = start + candidate_idx
            # Vectors in the same bucket probe each other, so count each pair in only one direction.
            is_canonical_pair = is_cross_bucket[rows, None] | (
                probe_nodes[rows, None] < member_nodes
            )
            is_candidate = (
                estimates[candidate_idx] >= cutoffs[rows, None]
            ) & is_canonical_pair
            has_candidate = is_candidate.any(axis=1)
            columns = np.flatnonzero(is_candidate.any(axis=0))
            yield rows[has_candidate], columns, is_candidate[has_candidate][:, columns]

    def _vectors(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return _rescale_vectors(
            lists_to_matrix(rows["vector"], self.centroids.shape[1])
        )


def _find_links(
    deduplicated: DataFrame,
    index: _CentroidIndex,
    block_rows: int,
    workspace: Workspace,
) -> DataFrame:
    vectors = deduplicated.select("node", "copies", "vector")
    schema = (
        f"{vectors.schema.toDDL()}, code binary, factor float, cell long, cosine float"
    )
    assigned = workspace.stage(vectors.mapInArrow(index.place, schema))
    cells = _compute_cell_bounds(assigned, index, block_rows)
    buckets = create_broadcast_table(
        deduplicated.sparkSession, enumerate(cells.districts.tolist()), "cell", "home"
    )
    encoded = assigned.join(buckets, "cell").selectExpr(
        *vectors.columns, "code", "factor", "bigint(home) AS home"
    )
    members = encoded.selectExpr("home AS district", *vectors.columns)
    schema = "node long, code binary, factor float, home long, district long"
    probes = encoded.drop("copies").mapInArrow(
        partial(index.visit, cells=cells), schema
    )
    screened = _compare_block_pairs(
        probes,
        members.drop("copies"),
        index.screen,
        "node long, district long",
        block_rows,
    )
    candidates = workspace.stage(screened.distinct().join(encoded, "node"))
    links = _compare_block_pairs(
        candidates,
        members,
        index.confirm,
        "node long, root long, partners long",
        block_rows,
    )
    return workspace.stage(links)


def _compute_cell_bounds(
    assigned: DataFrame, index: _CentroidIndex, block_rows: int
) -> _CellBounds:
    """Bound each cell by its farthest member and pack cells into buckets of up to ``block_rows`` rows."""
    sizes = np.zeros(len(index.centroids), np.int64)
    min_cosines = np.full(len(index.centroids), np.inf)
    for cell, size, cosine in (
        assigned.groupBy("cell").agg(F.count("*"), F.min("cosine")).collect()
    ):
        radius = math.acos(max(cosine - _FLOAT32_TOLERANCE, -1))
        max_angle = min(radius + math.acos(index.threshold), math.pi)
        sizes[cell], min_cosines[cell] = size, math.cos(max_angle) - _FLOAT32_TOLERANCE
    buckets = np.zeros_like(sizes)
    bucket = 0
    bucket_size = 0
    for cell, size in enumerate(sizes):
        if bucket_size + size > block_rows:
            bucket, bucket_size = bucket + 1, 0
        buckets[cell], bucket_size = bucket, bucket_size + size
    return _CellBounds(buckets, min_cosines)


def _compare_block_pairs(
    probes: DataFrame,
    members: DataFrame,
    compare_fn: Callable,
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Apply ``compare_fn`` to every (probe block, member block) pair within each bucket."""
    probe_blocks = probes.groupBy("district").agg(
        *aliased_columns(visitor_blocks=f"ceil(count(*) / {4 * block_rows})")
    )
    member_blocks = members.groupBy("district").agg(
        *aliased_columns(resident_blocks=f"ceil(count(*) / {block_rows})")
    )
    # Safe to collect and broadcast: there is at most one row per centroid.
    block_counts = probe_blocks.join(member_blocks, "district").toArrow()
    layout = F.broadcast(probes.sparkSession.createDataFrame(block_counts))

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        return (
            df.join(layout, "district")
            .withColumn(f"{side}_block", F.expr(f"pmod(xxhash64(node), {side}_blocks)"))
            .withColumn(
                f"{other_side}_block",
                F.expr(f"explode(sequence(0L, {other_side}_blocks - 1))"),
            )
            .select(
                *(F.col(name).alias(name) for name in df.columns),
                "visitor_block",
                "resident_block",
            )
            .groupBy("district", "visitor_block", "resident_block")
        )

    tiles = group_by_tile(probes, "visitor", "resident").cogroup(
        group_by_tile(members, "resident", "visitor")
    )
    return tiles.applyInArrow(lambda left, right: compare_fn(left, right), schema)


def _fit_centroids(deduplicated: DataFrame, sample_rows: int) -> np.ndarray:
    """Fit spherical k-means on a bounded sample, using about sqrt(n) centroids for n vectors."""
    count, width = count_and_width(deduplicated)
    if count == 0:
        return np.ones((1, width), np.float32)
    sample = bounded_sample(
        deduplicated.select("fingerprint", "vector"), "fingerprint", sample_rows
    )
    unit_vectors = _l2_normalize(
        _rescale_vectors(lists_to_matrix(sample["vector"], width))
    )
    centroids = unit_vectors[
        : min(math.isqrt(count), len(unit_vectors) // _SAMPLE_ROWS_PER_CELL + 1)
    ]
    for _ in range(_KMEANS_ITERATIONS):
        # Give the previous centroid a small weight so an empty cluster keeps its position.
        sums = centroids * np.float32(0.01)
        for chunk in np.array_split(unit_vectors, len(unit_vectors) // _CHUNK_ROWS + 1):
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        centroids = _l2_normalize(sums)
    return centroids


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, preserving cosines while keeping squares in range."""
    _, exponents = np.frexp(abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(float), -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
