"""Session settings and the shared work folder used by jobs that write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this package relies on: UTC wall clock for file times and
# run intervals, adaptive execution for skewed keys, Arrow for the few Python steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (one entry per delivered or counted file) lives in RocksDB,
    # off the JVM heap, so it can grow with the feeds.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "feedyard", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the package defaults plus ``conf`` overrides."""
    builder = SparkSession.builder.master(master).appName(app_name)
    merged = dict(DEFAULT_CONF)
    merged["spark.ui.enabled"] = "false"
    merged["spark.ui.showConsoleProgress"] = "false"
    merged.update({k.replace("__", "."): v for k, v in conf.items()})
    for key, value in merged.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; file times and run intervals are UTC instants."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When a local session names none (a laptop or a test), a folder under the SQL
    warehouse is chosen and registered as the checkpoint folder, so that later
    ``checkpoint()`` calls and streaming checkpoints land in the same place. On a
    cluster that folder might not be shared, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = warehouse.rstrip("/") + "/_feedyard_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/feedyard-work/{job}/{uuid.uuid4().hex}"


def ship_code() -> None:
    """Send this package's Python functions to executors by value.

    Python steps (row functions, file jobs) pickle their functions; pickling
    the package by value means executors need no installed copy of it.
    """
    from pyspark import cloudpickle

    import feedyard

    cloudpickle.register_pickle_by_value(feedyard)
