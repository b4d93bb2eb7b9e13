"""Session settings the jobs rely on and the shared folder they write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Configuration keys read by the jobs; all are optional.
OUTPUT_DIR_KEY = "spark.fleetpulse.outputDir"
HOT_KEY_ROWS_KEY = "spark.fleetpulse.hotKeyRows"
MAX_BATCH_ROWS_KEY = "spark.fleetpulse.maxBatchRows"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: all times are shown and truncated in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let streams started from now on keep their state in RocksDB, as lists and timers need, and save only its changes."""
    store = "spark.sql.streaming.stateStore"
    spark.conf.set(f"{store}.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set(f"{store}.rocksdb.changelogCheckpointing.enabled", "true")


def conf_int(spark: SparkSession, key: str, default: int) -> int:
    value = spark.conf.get(key, None)
    return int(value) if value else default


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    When neither is set, a local run makes a fresh folder and registers it as the
    checkpoint directory; on a cluster this is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    made = tempfile.mkdtemp(prefix="fleetpulse-ckpt-")
    spark.sparkContext.setCheckpointDir(made)
    return spark.sparkContext.getCheckpointDir() or made


def output_root(spark: SparkSession) -> str:
    """Base folder for job outputs: the configured output dir or the shared folder."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    return configured.rstrip("/") if configured else checkpoint_dir(spark) + "/fleetpulse"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job under the output root."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` as a parquet table under the shared checkpoint folder and read it back.

    Cuts the lineage (a lost executor recomputes from the table, not the plan)
    and fixes the content of non-deterministic columns for every later use.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/fleetpulse-tables/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(batch):
    """The micro-batch over enough tasks to use the cluster; rows move only if its files keep less than half of the cores busy."""
    cores = batch.sparkSession.sparkContext.defaultParallelism
    return batch if batch.rdd.getNumPartitions() * 2 >= cores else batch.repartition(cores)


_SHIPPED_KEY = "spark.fleetpulse.shippedPackage"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for pandas state functions).

    The package is zipped once per session into the shared checkpoint folder
    (through the Hadoop filesystem API) and added with ``addPyFile``, which
    distributes it to every executor.
    """
    if spark.conf.get(_SHIPPED_KEY, None):
        return
    import io
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{checkpoint_dir(spark)}/fleetpulse-pkg-{uuid.uuid4().hex[:8]}.zip"
    fs, p = _fs_path(spark, target)
    out = fs.create(p, True)
    out.write(bytearray(buffer.getvalue()))
    out.close()
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_KEY, target)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any filesystem Spark can reach (local, HDFS, object stores)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within its filesystem; the target's parents are made."""
    fs, path = _fs_path(spark, source)
    _, goal = _fs_path(spark, target)
    fs.mkdirs(goal.getParent())
    if not fs.rename(path, goal):
        raise OSError(f"could not rename {source} to {target}")


def write_once(df, path: str, file_format: str = "parquet") -> None:
    """Write ``df`` to ``path``, unless it is there already.

    The files are written to a folder of their own, two levels up, which is then renamed.  So ``path`` is complete as
    soon as it can be seen, and a writer that was stopped can simply start again.  This needs a filesystem that
    renames folders in one step, like HDFS.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        return
    staged = f"{path.rsplit('/', 2)[0]}/_staged/{uuid.uuid4().hex}"
    df.write.option("maxRecordsPerFile", 0).format(file_format).save(staged)
    move(spark, staged, path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (used to record that a batch's output is complete)."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()
