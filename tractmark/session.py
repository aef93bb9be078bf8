"""SparkSession builder and default configuration for tractmark jobs."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cap Arrow batch size: batches of long strings or large geometries are copied several times off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
    # Recording the Python call site of every expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    conf = SparkConf().setAppName("tractmark")
    conf.setAll(list({**DEFAULT_SPARK_CONF, **(conf_overrides or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()
