"""Spatial indexes of an input folder's boundary layers, built once and shared across Spark applications."""

import hashlib
import threading
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tractmark.concurrency import run_concurrently
from tractmark.functions.basics import Sql
from tractmark.operators.area_index import INDEX_FORMAT, AreaIndex
from tractmark.sources.files import SharedPath
from tractmark.sources.inputs import InputFolder
from tractmark.sources.ruca import build_ruca_lookup
from tractmark.sources.scratch import get_shared_folder

INDEX_DIR_CONF_KEY = "spark.tractmark.index.dir"

# States and counties are large and mostly interior, so quarter-degree tiles are sufficient.
_COARSE_TILES = 2

# Keyed by application id and index directory.
_opened: dict[tuple[str, str], AreaIndex] = {}
_index_locks: dict[tuple[str, str], threading.Lock] = {}


class LayerIndexes:
    """Spatial indexes of the layers. Boundaries rarely change, so each index is persisted on first use.

    Indexes are stored under ``spark.tractmark.index.dir``, or the checkpoint directory if that is unset,
    keyed by a content hash of their source rows. Changed data gets a new index, while identical data in
    another input folder reuses the existing one. Applications can safely build indexes concurrently.
    """

    def __init__(self, inputs: InputFolder):
        self._inputs = inputs

    def areas(self, layer: str) -> DataFrame:
        """Return the rows of one census layer, including their polygons."""
        return self._inputs.read("census_areas").filter(f"layer = '{layer}'")

    def prepare(self, *names: str) -> None:
        """Build the named indexes concurrently rather than lazily on first use."""
        run_concurrently(
            self._inputs.spark, {name: partial(getattr, self, name) for name in names}
        )

    @property
    def states(self) -> AreaIndex:
        """Full-resolution state boundaries, labelled with ``geoid`` and postal code ``stusps``."""
        return self._census_index(
            "state", "struct(geoid, stusps)", tile_level=_COARSE_TILES
        )

    @property
    def map_states(self) -> AreaIndex:
        """Simplified cartographic state boundaries, labelled with their geoid."""
        return self._census_index("state_cb", "geoid", tile_level=_COARSE_TILES)

    @property
    def counties(self) -> AreaIndex:
        """Counties, labelled with ``geoid`` and ``name``."""
        return self._census_index(
            "county", "struct(geoid, name)", tile_level=_COARSE_TILES
        )

    @property
    def tracts(self) -> AreaIndex:
        """The 2020 tracts used to evaluate geocodes, labelled with their geoid."""
        return self._census_index("tract_2020", "geoid")

    @property
    def commuting(self) -> AreaIndex:
        """The 2010 tracts on which RUCA commuting codes are defined, labelled with ``geoid`` and ``ruca``."""

        def load_tracts_with_ruca() -> DataFrame:
            ruca_codes = build_ruca_lookup(self._inputs.read("ruca_sheet")).selectExpr(
                "geoid10 geoid", "ruca"
            )
            return self.areas("tract_2010").join(ruca_codes, "geoid", "left")

        return self._index(
            "commuting",
            ["census_areas", "ruca_sheet"],
            load_tracts_with_ruca,
            "struct(geoid, ruca)",
        )

    @property
    def tribal(self) -> AreaIndex:
        """Tribal areas, which overlap, labelled with their id."""
        return self._table_index("tribal_areas", "area_id")

    @property
    def all_census(self) -> AreaIndex:
        """All census layers in one index, labelled with ``layer`` and ``geoid``."""
        return self._table_index("census_areas", "struct(layer, geoid)")

    def _census_index(self, layer: str, label: Sql, **options) -> AreaIndex:
        return self._index(
            layer, ["census_areas"], partial(self.areas, layer), label, **options
        )

    def _table_index(self, table: str, label: Sql) -> AreaIndex:
        return self._index(table, [table], partial(self._inputs.read, table), label)

    def _index(
        self,
        name: str,
        source_tables: list[str],
        areas: Callable[[], DataFrame],
        label: Sql,
        **options,
    ) -> AreaIndex:
        spark = self._inputs.spark
        configured_dir = spark.conf.get(INDEX_DIR_CONF_KEY, None)
        root = (
            SharedPath(spark, configured_dir)
            if configured_dir
            else get_shared_folder(spark) / "tractmark-indexes"
        )
        digests = [self._inputs.source(table).digest() for table in source_tables]
        index_spec = repr((INDEX_FORMAT, label, options, digests))
        index_dir = (
            root / f"{name}-{hashlib.sha256(index_spec.encode()).hexdigest()[:32]}"
        )
        key = spark.sparkContext.applicationId, str(index_dir)
        with _index_locks.setdefault(key, threading.Lock()):
            if key not in _opened or not _opened[key].path.exists():
                completed = filter(
                    None,
                    (
                        AreaIndex.open(index_dir / attempt)
                        for attempt in index_dir.names()
                    ),
                )
                build_dir = index_dir / uuid.uuid4().hex
                _opened[key] = next(completed, None) or AreaIndex.build(
                    areas(), label, path=build_dir, **options
                )
            return _opened[key]
