"""MinHash LSH clustering of similar texts, shared by document-level and line-level deduplication.

1. Compute a signature for each text without a shuffle, and deduplicate the signatures of identical texts.
2. Bucket the signatures by LSH banding. A 128-bit sketch derived from the same MinHash values
   filters out chance collisions, and the remaining pairs are merged into candidate clusters.
3. Shuffle each candidate's text once, to its cluster, and verify links on the full shingle sets.
   In a very large cluster with few links, an exact prefix filter prunes the pairs to compare.
4. Run union-find on the verified links to get the similarity classes.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractmark.functions.basics import Sql, aliased_columns, with_columns
from tractmark.llm.batches import (
    fingerprints,
    matrix_to_lists,
    odd_constants,
    mix_bits,
    slice_batches,
)
from tractmark.llm.linking import find_spanning_links
from tractmark.llm.prefix_filter import possible_tiles
from tractmark.llm.shingles import Shingles
from tractmark.llm.tables import (
    BLOOM_FILTER_CAPACITY,
    Workspace,
    left_join_prefiltered,
    might_contain,
)
from tractmark.llm.union_find import find_components
from tractmark.operators.joins import skew_join

# Explodes signatures into one row per bucket, or key, processed in a single pass.
KeyPass = Callable[[DataFrame], DataFrame]

SKETCH_COLUMNS = ["sketch_0", "sketch_1"]
# Maximum number of signatures, and bytes of text, per block of an oversized bucket or cluster.
BLOCK_SIGNATURES = 512
BLOCK_BYTES = 2**19

_SKETCH_BITS = 128
_SKETCH_FALSE_NEGATIVE_RATE = 1e-6
_BUCKET_SAMPLE_STEP = 64
_BYTES_PER_CANDIDATE = 256
_KEYS_PER_SHARD = 2**18
_POSITION_BITS = 12


class ComparisonUnits(Protocol):
    """Defines which parts of a document are compared. Documents are rows of ``doc`` and ``text``."""

    item_type: str

    def split(self, documents: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
        """Split documents into items and return the item keys and texts."""

    def shingles(self, texts: pa.Array) -> Shingles: ...

    def texts(self, documents: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return ``item`` and ``text`` rows for at least every item in ``candidates``."""


class Banding(Protocol):
    """An LSH scheme that hashes MinHash values into ``n_keys`` keys of ``key_hashes`` values each, then buckets them."""

    n_keys: int
    key_hashes: int

    def turns(self, signatures: DataFrame, workspace: Workspace) -> list[KeyPass]:
        """Return passes that together emit a signature once per bucket (``group``) it may share with another."""


def compute_signatures(
    documents: DataFrame,
    units: ComparisonUnits,
    banding: Banding,
    count_shingles: bool = False,
) -> DataFrame:
    """Compute a ``fingerprint``, a sketch and ``keys`` for each ``item``, and assign it a ``node`` id.

    The result must be staged so that the ids are stable.
    """
    schema_fields = [
        f"item {units.item_type}, fingerprint binary, keys array<long>",
        *(f"{name} long" for name in SKETCH_COLUMNS),
        *["n_shingles long"] * count_shingles,
    ]
    signature_fn = partial(
        _compute_signature_batches,
        units,
        banding.n_keys,
        banding.key_hashes,
        count_shingles,
    )
    signatures = documents.mapInArrow(signature_fn, ", ".join(schema_fields))
    return signatures.withColumn("node", F.monotonically_increasing_id())


def plan_shared_key_passes(
    signatures: DataFrame, n_keys: int, workspace: Workspace
) -> list[KeyPass]:
    """Return passes that emit a signature once per possibly shared ``key`` among its first ``n_keys``.

    Most keys are unique. The shared ones are found by shuffling only the keys, in sorted arrays, which is
    far cheaper than shuffling rows. They are split into enough passes to fit the Bloom filter capacity.
    """
    n_shards = signatures.count() * n_keys // _KEYS_PER_SHARD + 1
    shard_fn = partial(_shard_keys, n_keys, n_shards)
    sharded_keys = signatures.select("keys").mapInArrow(
        shard_fn, "shard long, keys array<long>"
    )
    shared_keys = workspace.stage(
        sharded_keys.groupBy("shard").applyInArrow(_find_duplicate_keys, "key long")
    )
    n_passes = min(shared_keys.count() // BLOOM_FILTER_CAPACITY + 1, n_keys)

    def explode_shared_keys(
        in_pass: Sql, is_shared: Column, rows: DataFrame
    ) -> DataFrame:
        rows = rows.selectExpr(
            "*", f"posexplode(slice(keys, 1, {n_keys})) AS (place, key)"
        )
        rows = with_columns(
            rows, key=f"shiftleft(bigint(key), {_POSITION_BITS}) | place"
        )
        return rows.filter(in_pass).filter(is_shared)

    pass_filters = (
        f"(key & {2**_POSITION_BITS - 1}) % {n_passes} = {pass_index}"
        for pass_index in range(n_passes)
    )
    return [
        partial(
            explode_shared_keys,
            in_pass,
            might_contain(shared_keys.filter(in_pass), "key"),
        )
        for in_pass in pass_filters
    ]


def find_similarity_classes(
    documents: DataFrame,
    signed: DataFrame,
    units: ComparisonUnits,
    banding: Banding,
    threshold: float,
    workspace: Workspace,
) -> DataFrame:
    """Return each ``item`` in ``signed`` that has an exact or near duplicate, with the ``first`` item of its class."""
    fingerprint_counts = signed.groupBy("fingerprint").agg(
        *aliased_columns(node="min(node)", copies="count(*)")
    )
    exact_duplicates = workspace.stage(fingerprint_counts.filter("copies > 1"))
    distinct_signatures = _deduplicate_signatures(signed, exact_duplicates, workspace)
    clusters = _find_candidate_clusters(
        distinct_signatures, banding, threshold, workspace
    )
    candidates = signed.filter(might_contain(clusters, "node")).join(clusters, "node")
    candidates = workspace.stage(
        candidates.selectExpr("item", "fingerprint", "node", "root AS group")
    )
    classes = _verify_candidates(documents, candidates, units, threshold, workspace)

    near_duplicates = candidates.join(classes, "node").select("fingerprint", "root")
    labels = exact_duplicates.join(near_duplicates, "fingerprint", "full")
    labels = workspace.stage(
        labels.selectExpr("fingerprint", "coalesce(root, node) AS label")
    )
    members = signed.filter(might_contain(labels, "fingerprint")).select(
        "item", "node", "fingerprint"
    )
    members = workspace.stage(
        skew_join(members, labels, "fingerprint", "node").drop("fingerprint")
    )
    representatives = members.groupBy("label").agg(*aliased_columns(first="min(item)"))
    return skew_join(members, representatives, "label", "node").select("item", "first")


def _deduplicate_signatures(
    signed: DataFrame, exact_duplicates: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return one signature per distinct text, shuffling only the rows that may be in ``exact_duplicates``."""
    maybe_duplicate = might_contain(exact_duplicates, "fingerprint")
    columns = ["node", "keys", *SKETCH_COLUMNS]
    deduplicated = (
        signed.filter(maybe_duplicate)
        .groupBy("fingerprint", *columns[1:])
        .agg(*aliased_columns(node="min(node)"))
    )
    return (
        signed.filter(~maybe_duplicate)
        .select(*columns)
        .union(workspace.stage(deduplicated.select(*columns)))
    )


def _find_candidate_clusters(
    signatures: DataFrame, banding: Banding, threshold: float, workspace: Workspace
) -> DataFrame:
    max_distance = _max_sketch_distance(banding.n_keys * banding.key_hashes, threshold)
    make_matcher = partial(_make_sketch_matcher, most_bits=max_distance)
    rows = with_columns(
        signatures.select("node", "keys", *SKETCH_COLUMNS), member="node"
    )
    clusters = None
    for key_pass in banding.turns(signatures, workspace):
        pass_rows = rows
        if clusters is not None:
            # Relabel clustered nodes with their root so that later buckets do not link them again.
            relabelled = with_columns(
                left_join_prefiltered(rows, clusters, "node"),
                node="coalesce(root, node)",
            )
            pass_rows = workspace.stage(relabelled)
        members = key_pass(pass_rows).selectExpr(
            "group", "node", "member", "1 AS weight", *SKETCH_COLUMNS
        )
        sample = members.filter(f"pmod(hash(member), {_BUCKET_SAMPLE_STEP}) = 0")
        weights = sample.selectExpr("group", f"{_BUCKET_SAMPLE_STEP} AS weight")
        links = find_spanning_links(
            members, weights, make_matcher, BLOCK_SIGNATURES, workspace
        )
        clusters = find_components(
            links if clusters is None else links.union(clusters), workspace
        )
    return clusters


def _verify_candidates(
    documents: DataFrame,
    candidates: DataFrame,
    units: ComparisonUnits,
    threshold: float,
    workspace: Workspace,
) -> DataFrame:
    texts = (
        units.texts(documents, candidates)
        .dropDuplicates(["item"])
        .join(candidates, "item")
    )
    weight_expr = f"octet_length(text) + {_BYTES_PER_CANDIDATE} AS weight"
    members = workspace.stage(
        texts.selectExpr("group", "node", "node AS member", "text", weight_expr)
    )

    def make_matcher(rows: pa.RecordBatch) -> Callable:
        return units.shingles(rows["text"]).similar(threshold)

    tiler = partial(possible_tiles, shingler=units.shingles, threshold=threshold)
    return find_components(
        find_spanning_links(
            members, members, make_matcher, BLOCK_BYTES, workspace, tiler
        ),
        workspace,
    )


def _compute_signature_batches(
    units: ComparisonUnits,
    n_keys: int,
    key_hashes: int,
    count_shingles: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    bit_indexes, hash_indexes = np.divmod(
        np.arange(_SKETCH_BITS, dtype=np.uint32), n_keys * key_hashes
    )
    multipliers = odd_constants(key_hashes, np.uint64, seed=2)[:, None]
    for items, texts in map(units.split, slice_batches(batches)):
        shingles = units.shingles(texts)
        minhashes = shingles.minhashes(n_keys * key_hashes)
        keys = mix_bits(
            (minhashes.reshape(n_keys, key_hashes, len(items)) * multipliers).sum(
                axis=1
            )
        )
        bits = (minhashes[hash_indexes] >> bit_indexes[:, None] & 1).astype(bool)
        columns = {
            "item": items,
            "fingerprint": pa.array(fingerprints(texts), pa.binary()),
            "keys": matrix_to_lists(keys.astype(np.int64).T),
        }
        columns |= zip(
            SKETCH_COLUMNS,
            np.packbits(bits.T.ravel())
            .view(np.int64)
            .reshape(-1, len(SKETCH_COLUMNS))
            .T,
        )
        if count_shingles:
            columns["n_shingles"] = pa.array(map(len, shingles.sets()), pa.int64())
        yield pa.record_batch(columns)


def _shard_keys(
    n_keys: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each batch's keys by shard. Hot keys are capped at two copies, enough to detect a duplicate."""
    for batch in batches:
        keys = batch["keys"].flatten().to_numpy().reshape(len(batch), -1)[:, :n_keys]
        keys = np.sort(keys << _POSITION_BITS | np.arange(n_keys), axis=None)
        keys = np.append(keys[:2], keys[2:][keys[2:] != keys[:-2]])
        shards = ((keys / 2.0**64 + 0.5) * n_shards).astype(np.int64)
        starts = np.flatnonzero(np.diff(shards, prepend=-1))
        key_lists = pa.ListArray.from_arrays(
            np.append(starts, len(keys)).astype(np.int32), keys
        )
        yield pa.record_batch({"shard": shards[starts], "keys": key_lists})


def _find_duplicate_keys(shard: pa.Table) -> pa.Table:
    keys = np.sort(pc.list_flatten(shard["keys"]).to_numpy())
    return pa.table({"key": pc.unique(keys[1:][keys[1:] == keys[:-1]])})


def _max_sketch_distance(n_hashes: int, threshold: float) -> int:
    """Return the sketch Hamming distance that two texts at the threshold exceed with probability at most 1e-6."""
    distance_pmf = np.ones(1)
    for n_bits in np.bincount(np.arange(_SKETCH_BITS) % n_hashes):
        hash_pmf = (1 - threshold) * np.polynomial.polynomial.polypow(
            [0.5, 0.5], n_bits, _SKETCH_BITS
        )
        hash_pmf[0] += threshold
        distance_pmf = np.convolve(distance_pmf, hash_pmf)
    return int(
        np.searchsorted(np.cumsum(distance_pmf), 1 - _SKETCH_FALSE_NEGATIVE_RATE)
    )


def _make_sketch_matcher(rows: pa.RecordBatch, most_bits: int) -> Callable:
    sketch_words = [rows[name].to_numpy().view(np.uint64) for name in SKETCH_COLUMNS]
    return (
        lambda left, right: sum(
            np.bitwise_count(word[left] ^ word[right]) for word in sketch_words
        )
        <= most_bits
    )
