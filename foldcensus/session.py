"""SparkSession factory with the default configuration for these jobs."""

from pyspark.sql import SparkSession

# Applied only to keys that the cluster configuration does not set.
SQL_DEFAULTS = {
    # Rows contain entire files, so the default batch size of 4,096 rows can use gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Streaming state has one entry per protein, which is too large to keep on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def session(app_name: str = "foldcensus") -> SparkSession:
    """Get or create the session. Master, memory and storage settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    # Streaming jobs checkpoint in every micro-batch, so let Spark delete unreferenced checkpoints.
    spark = builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
