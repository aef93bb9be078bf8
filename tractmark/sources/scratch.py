"""Stage intermediate tables in the cluster's shared checkpoint folder.

A staged table truncates the query plan's lineage, survives executor loss and has a known size.
"""

import re
import tempfile
import threading
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tractmark.sources.files import SharedPath

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

_CHEAP_PLAN_NODE_PATTERN = re.compile(
    r"\W*(?:Project .*|Filter .*|Relation .* parquet)"
)
_PROCESS_TOKEN = uuid.uuid4().hex
_creation_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> SharedPath:
    """The folder named by ``spark.checkpoint.dir``; only local mode may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or context.getCheckpointDir()
    if folder:
        return SharedPath(spark, folder)
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    return _create_temp_folder(SharedPath(spark, f"file://{tempfile.gettempdir()}"))


def new_scratch_path(spark: SparkSession) -> SharedPath:
    """Return a unique path in a shared folder that is deleted when this process exits."""
    return _create_temp_folder(get_shared_folder(spark)) / uuid.uuid4().hex


def stage(
    df: DataFrame,
    path: SharedPath | None = None,
    partition_by: list[str] | None = None,
    **options: str,
) -> DataFrame:
    """Materialize ``df`` as a Parquet table in scratch space and read it back."""
    spark = df.sparkSession
    target = str(path or new_scratch_path(spark))
    df.write.options(**options).parquet(target, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(target)


def stage_if_expensive(df: DataFrame) -> DataFrame:
    """Stage ``df``, unless its plan has only projections and filters over a Parquet scan."""
    plan_nodes = df._jdf.queryExecution().optimizedPlan().treeString().splitlines()
    return df if all(map(_CHEAP_PLAN_NODE_PATTERN.fullmatch, plan_nodes)) else stage(df)


class ScratchSpace:
    """Context manager for staged tables that are deleted when the ``with`` block exits.

    A DataFrame used after the block must not depend on them: materialize it with :func:`stage` first.
    """

    def __init__(self, spark: SparkSession):
        self._folder = new_scratch_path(spark)

    def __enter__(self) -> Self:
        self._remove = self._folder.create_temporary_folder()
        return self

    def __exit__(self, *_) -> None:
        self._remove()

    def stage(self, df: DataFrame, **options: str) -> DataFrame:
        return stage(df, self._folder / uuid.uuid4().hex, **options)


def _create_temp_folder(parent: SharedPath) -> SharedPath:
    folder = parent / f"tractmark-scratch-{_PROCESS_TOKEN}"
    with _creation_lock:
        if not folder.exists():
            folder.create_temporary_folder()
    return folder
