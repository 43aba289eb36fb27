"""Session settings and shared output folders.

Jobs write their tables under the shared folder the cluster names in
``spark.checkpoint.dir``; every run takes a fresh sub-folder, so nothing
written by an earlier run is overwritten or removed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every skyfold session should carry.  AQE re-plans joins at
#: runtime (broadcasting sides that turn out small, splitting skewed
#: partitions), and a UTC session keeps minute truncation of
#: TIMESTAMP_NTZ values free of daylight-saving shifts.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def make_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "skyfold",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the recommended settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, naming a scratch one only if unset.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as
    is; a cluster session without it is refused, since a machine-local
    folder is not visible to every executor.  A local session without it
    gets a fresh scratch folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage shared by all executors")
        base = tempfile.mkdtemp(prefix="skyfold-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    return f"{ensure_checkpoint_dir(spark)}/skyfold/{job}-{uuid.uuid4().hex[:12]}"
