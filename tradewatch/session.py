"""Spark session settings the jobs expect, and the shared folder they write to."""

from __future__ import annotations

import logging
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("tradewatch")

# Settings every job relies on: UTC times, adaptive execution (runtime coalescing and skew-join
# splitting), Arrow for the few Python stages, no web UI, and generated code sized for the JIT.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are set high on a cluster and coalesced at run time to about this size;
    # file splits of the same size keep a task's input within executor memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Stages whose generated method would exceed HotSpot's JIT limit fall back to per-expression
    # code instead of running interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app: str = "tradewatch", extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings above.

    On a cluster pass its master and a partition count sized for the largest shuffle (for
    example the trade volume divided by 128 MB); adaptive execution coalesces smaller stages.
    """
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(SESSION_SETTINGS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Lineage cuts and written tables go there. When the session names none (a local session,
    as in tests), a fresh folder is made and registered as the checkpoint folder. On a cluster the
    setting is required, because machines don't see each other's local folders.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all machines of {master} share")
    made = tempfile.mkdtemp(prefix="tradewatch-")
    log.warning("spark.checkpoint.dir is not set; using local folder %s", made)
    spark.sparkContext.setCheckpointDir(made)
    spark.conf.set("spark.checkpoint.dir", made)
    return made


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared folder for one run's tables and stream checkpoints."""
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
