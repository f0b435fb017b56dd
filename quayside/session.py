"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "quayside") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it.  On a local master
    with no setting, a fresh temporary folder is created and registered, so that tests
    and single-machine runs work; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="quayside-work-")
        sc.setCheckpointDir(path)
        spark.conf.set("spark.checkpoint.dir", path)
        return path
    raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the shared work folder for one run of a job.

    Only the name is made here; Spark's writers create the folder on whatever file
    system the shared folder lives on (local, HDFS or an object store), so nothing is
    created through the driver's local disk and no earlier run's output is replaced.
    """
    return f"{shared_work_dir(spark)}/{name}/run-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str = "tables") -> DataFrame:
    """``df`` written below the shared work folder and read back.

    Like a checkpoint, this cuts the lineage and survives lost executors.  The size that
    the planner then assumes is that of the files; a checkpoint keeps the estimate of the
    plan behind it, which joins multiply, so that in a loop it grows without bound.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_count(spark: SparkSession) -> int:
    """How many tasks keep every core busy with work that is heavier than its bytes tell."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


@contextmanager
def text_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Queries that run inside hand at most ``rows`` rows at a time to Python workers.

    Both sides hold a batch whole.  At Spark's usual 10,000 rows, long texts take hundreds
    of megabytes for each running task.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def ship_package(spark: SparkSession) -> None:
    """Make ``quayside`` importable on Python workers (once per session).

    Jobs that run Python on executors (Arrow-batched helpers, grouped fits) call this;
    it zips the installed package and registers it with ``addPyFile``.
    """
    import os
    import zipfile

    import quayside

    if spark.conf.get("quayside.package.shipped", "false") == "true":
        return
    root = os.path.dirname(os.path.abspath(quayside.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="quayside-pkg-"), "quayside.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("quayside", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set("quayside.package.shipped", "true")
