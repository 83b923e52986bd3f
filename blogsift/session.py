"""Session settings and the shared folder that jobs write models, logs and checkpoints to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


# Tables written by ``materialise`` in this process; nothing else is ever removed.
_written: set[str] = set()


def build_session(master: str | None = None, app_name: str = "blogsift", shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are written for.

    Adaptive execution coalesces small shuffles, splits skewed join partitions and turns
    joins into broadcasts when the runtime size of a side is below the threshold.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Streaming state (seen URLs, running counts) lives in RocksDB on local disk rather
        # than in executor memory, so it can grow with the number of distinct keys.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting uses its warehouse folder; on a cluster the
    setting is required, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/intermediate"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialise(df, label: str, schema=None):
    """Write ``df`` once as a Parquet table under the shared folder and read it back.

    This cuts the lineage: later jobs read the rows instead of recomputing them, and a
    lost executor re-reads files rather than re-running the plan.  The plan is computed
    exactly once, which an eager ``checkpoint()`` of an uncached frame does not ensure.
    With a ``schema``, the rows are read back as its types.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    _written.add(path)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def discard(df) -> None:
    """Remove the tables that ``materialise`` wrote in this process and ``df`` reads.

    For results that are finished with: neither ``df`` nor what was derived from it can be read again.
    """
    spark = df.sparkSession
    for path in {file.rsplit("/", 1)[0] for file in df.inputFiles()}:
        for own in [p for p in _written if path.split(":", 1)[-1].lstrip("/") == p.split(":", 1)[-1].lstrip("/")]:
            target = spark._jvm.org.apache.hadoop.fs.Path(own)
            target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
            _written.discard(own)
