"""SparkSession builders with the recommended settings.

Jobs produce the same results on any session and never modify the session passed to them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches per series and day form only a few hundred groups, so avoid the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Streaming state grows with the data, so keep it off-heap and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Wide catalogs generate methods above this size, which the JVM does not JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single load generates more classes than the default 100 entries and would thrash the cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-session class loaders make every stream recompile the same generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a call site for every column expression doubles the calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, using the master set by ``spark-submit`` by default."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("pleamar").config(map=conf).getOrCreate()


def local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session, with partitions small enough to use every core."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "256k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )
