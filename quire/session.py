"""Session settings and the shared folders that jobs write to."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings this library relies on: UTC timestamps, AQE re-planning (broadcast
# only when a side is measured small, split skewed join partitions) and
# dynamic partition overwrite, so rewriting a batch replaces only that batch.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

OUTPUT_DIR_CONF = "quire.output.dir"


def build_session(master: str = "local[*]", app_name: str = "quire", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; on a cluster pass the cluster's master."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Session-level settings every job needs, whoever built the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    A cluster must name one in ``spark.checkpoint.dir``.  Only a local session
    without one gets a fresh private folder, as tests do.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="quire-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which batch outputs are written.

    ``quire.output.dir`` wins; otherwise outputs go beside the checkpoints.
    """
    apply_job_settings(spark)
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/quire-output"


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under a fresh folder in the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but stays columnar, so later
    readers prune columns and push filters; a lost executor's work is re-read,
    not recomputed.  Each call takes a new folder, so nothing stale is read.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/quire-staged/{uuid.uuid4().hex}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)
