"""Session helpers: settings the jobs rely on and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
COMMITTED = "_COMMITTED"  # ends a whole folder; the committer's own _SUCCESS can be switched off

# Settings every job assumes: ANSI SQL (errors on bad casts are avoided with
# try_* functions), UTC timestamps, adaptive execution with skew-join splitting.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "ratewise", checkpoints: str | None = None
) -> SparkSession:
    """A session for local runs and tests (no UI, few shuffle partitions)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    if checkpoints:
        builder = builder.config("spark.checkpoint.dir", checkpoints)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage. Only a local-mode
    session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ratewise jobs")
        configured = tempfile.mkdtemp(prefix="ratewise-ckpt-")
    sc.setCheckpointDir(configured)
    return configured


def run_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder of this run below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read from it; ``inputFiles`` tells where."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def bucketed(df: DataFrame, key: str, name: str) -> DataFrame:
    """``df`` written to a new shared folder in buckets of ``key`` and read from it.

    Unlike a checkpoint, later jobs read only the columns that they use, and
    they still group and join by ``key`` without a shuffle.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, name)
    table = f"{name}_{uuid.uuid4().hex}"
    df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).option("path", path).saveAsTable(table)
    return spark.table(table)


def together(spark: SparkSession, steps: list[Callable[[], T]]) -> list[T]:
    """Results of steps that don't need each other. Their jobs run at the same time, so that small ones leave no cores idle."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system, which need not be this machine's."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, fs = hadoop_path(spark, path)
    return fs.exists(found)


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    found, fs = hadoop_path(spark, path)
    fs.create(found, True).close()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
