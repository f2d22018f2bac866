"""Session construction and the shared folder used for checkpoints and job output."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings every adreg job expects; cluster-specific sizes are left to the caller.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "adreg", conf: dict | None = None) -> SparkSession:
    """Return a session with adreg's defaults; `conf` entries override them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    Lineage cuts and intermediate tables go here, never to a machine-local
    temporary folder. The setting must be present; callers that own the
    session (tests, local runs) set it before calling jobs.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job `name`."""
    return f"{shared_dir(spark)}/adreg-work/{name}-{uuid.uuid4().hex[:12]}"


def side_by_side(spark: SparkSession, run: Callable, items: Iterable) -> list:
    """Call `run` for each of a few items at once, so that their Spark jobs share the cluster.

    For independent steps of many small jobs each. An error is raised once all have ended.
    """
    items = list(items)
    if not items:
        return []
    with ThreadPoolExecutor(len(items)) as pool:
        return list(pool.map(inheritable_thread_target(spark)(run), items))
