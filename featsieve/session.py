"""Session-level settings: the shared work folder, run ids and materialization of reused tables."""

from __future__ import annotations

import tempfile
import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.featsieve.workDir"
MAX_BROADCAST_ROWS_CONF = "spark.featsieve.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 200_000


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir`` or the context."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared work root for written tables, models and stream state.

    The root is ``spark.featsieve.workDir`` when set, else ``<spark.checkpoint.dir>/featsieve``.
    Both must name storage every executor can reach (HDFS, object store, shared mount).
    """
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        base = checkpoint_dir(spark)
        if not base and spark.sparkContext.master.startswith("local"):
            # single-machine session without a configured folder: a private scratch folder
            base = tempfile.mkdtemp(prefix="featsieve-")
            spark.sparkContext.setCheckpointDir(base)
            base = spark.sparkContext.getCheckpointDir() or base
        if not base:
            raise RuntimeError(
                "no shared folder configured: set spark.checkpoint.dir (or spark.featsieve.workDir)"
            )
        root = base.rstrip("/") + "/featsieve"
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts if p]])


def new_run_id() -> str:
    """Default run id: epoch milliseconds, one per job invocation."""
    return str(int(time.time() * 1000))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Row bound under which a model-sized lookup table is broadcast instead of shuffled."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS_CONF, str(DEFAULT_MAX_BROADCAST_ROWS)))


def persist(df: DataFrame) -> DataFrame:
    """Keep a table reused by several passes (greedy rounds, two-pass binning).

    Memory and disk, serialized: a lost executor only forces recomputation from the
    (short) lineage of a scan, a dedupe and a projection.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder, for long iterative lineages."""
    return df.checkpoint(eager=True)
