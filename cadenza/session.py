"""A SparkSession configured for the store's reports.

On a cluster the session usually comes from the launcher; ``get_session``
only fills settings that are still unset, so cluster-wide values (shuffle
partitions, checkpoint folder, memory) always win.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the reports rely on: adaptive execution re-plans joins from real
# sizes, coalesces small shuffle partitions and splits skewed join partitions
# (one hit track holds about a tenth of all invoice lines).  Streaming state
# lives in RocksDB so large keyed state (seen line ids, open windows) spills
# to local disk instead of the executor heap.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Rows of the store's large tables are short and compress well.  Spark's usual
# shares of a task, 64 MB shuffled or 128 MB read, hold many millions of them and
# take gigabytes once sorted or grouped.
TASK_SIZES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
}

# Settings that only take effect when the session is first created.
AT_LAUNCH = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def fill_unset(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_session(master: str | None = None, app_name: str = "cadenza",
                extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in AT_LAUNCH.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in (extra or {}).items():
        spark.conf.set(key, value)
    fill_unset(spark, RECOMMENDED | TASK_SIZES)
    return spark
