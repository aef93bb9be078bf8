"""Column expressions and DataFrame helpers for embedding vectors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractmark.functions.basics import with_columns
from tractmark.llm.batches import lists_to_matrix

LEAST_LONG, GREATEST_LONG = -(2**63), 2**63 - 1
# Relative tolerance used to widen bounds, well above any floating-point rounding error.
ROUNDING_TOLERANCE = 1e-9
VECTORS_PER_SLICE = 256


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN component. Never returns null."""
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    return F.coalesce(
        F.forall(vector, lambda value: F.abs(value) < float("inf")), F.lit(False)
    )


def fixed_point(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, clamped to 64 bits, or null if the vector is not finite."""
    return F.when(
        is_finite(vector),
        F.transform(vector, lambda value: F.floor(value.cast("double") * scale)),
    )


def count_and_width(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum ``vector`` dimension (at least 1)."""
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return count, width or 1


def limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Among rows that differ only in ``vec_id``, keep the ``max_copies`` with the smallest ids.

    When ties are broken by smaller id, the dropped rows cannot be in the top ``max_copies`` of any search.
    Spark applies the limit within each task first, so heavily duplicated vectors do not skew a partition.
    """
    partition_cols = ", ".join(vectors.drop("vec_id").columns)
    ranked = with_columns(
        vectors,
        copy_no=f"dense_rank() OVER (PARTITION BY {partition_cols} ORDER BY vec_id)",
    )
    return ranked.filter(f"copy_no <= {max_copies}").drop("copy_no").distinct()


def map_vector_batches(
    batch_fn: Callable[..., pa.Array], result_type: str, width: int, *extra_cols: str
) -> Column:
    """Return an Arrow UDF column that applies ``batch_fn(matrix, *extra_cols)`` to slices of ``vector``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), VECTORS_PER_SLICE):
                vectors, *columns = batch[start : start + VECTORS_PER_SLICE].flatten()
                yield batch_fn(
                    lists_to_matrix(vectors, width).astype(float),
                    *map(np.asarray, columns),
                )

    return F.arrow_udf(apply, result_type)(F.struct("vector", *extra_cols))
