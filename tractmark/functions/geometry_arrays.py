"""Build Arrow geometry arrays from flat coordinates without allocating an object per vertex."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tractmark.schemas import POINT_TYPE


def point_array(coordinates: np.ndarray, is_null: np.ndarray | None = None) -> pa.Array:
    """Rows of longitude and latitude as points."""
    mask = None if is_null is None else pa.array(is_null)
    return pa.StructArray.from_arrays(
        list(coordinates.T.astype(float, order="C")), POINT_TYPE.names, mask=mask
    )


def geometry_array(
    coordinates: np.ndarray,
    vertices_per_ring: Sequence[int],
    rings_per_polygon: Sequence[int],
    polygons_per_row: Sequence[int],
    is_null: Sequence[bool],
) -> pa.Array:
    """Nest a flat array of vertices into rings, polygons and rows."""

    def to_list_array(
        values: pa.Array, sizes: Sequence[int], mask: pa.Array | None = None
    ) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(sizes)).astype(np.int32), values, mask=mask
        )

    polygons = to_list_array(
        to_list_array(point_array(coordinates), vertices_per_ring), rings_per_polygon
    )
    return to_list_array(polygons, polygons_per_row, pa.array(is_null, pa.bool_()))
