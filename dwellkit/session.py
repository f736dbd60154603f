"""Session and storage helpers shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "dwellkit", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    Epoch-millisecond arithmetic does not depend on the session zone, but
    timestamps read from text and written to CSV do, so the zone is UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables, staging folders and stream checkpoints below it,
    so that a lost executor never takes a job's only copy with it.  Only a
    ``local[...]`` session without the setting gets a scratch folder of its
    own; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path and sc.master.startswith("local"):
            path = tempfile.mkdtemp(prefix="dwellkit-local-")
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir() or path
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that write tables")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/dwellkit/{job}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder (reliable, not local)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Spread a narrow scan over all cores before heavy per-row work.

    A table stored as one row group is read by a single task; parsing JSON
    or URLs row by row would then run on one core.  When the scan already
    has at least as many partitions as the cluster has cores (any large
    table), this returns ``df`` unchanged and adds no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
