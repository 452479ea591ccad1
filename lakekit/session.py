"""Session helpers: the settings every lakekit job assumes, and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs rely on.  UTC makes dates derived from timestamps stable, AQE
# re-plans joins and coalesces shuffle partitions at run time, and skew-join
# splitting protects joins against hot keys such as a shared guest account.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


# Target bytes per task for scans and shuffles: large enough to amortise task
# overhead, small enough to sort and hash in executor memory without spilling much.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def sizing_conf(input_bytes: int, total_cores: int, target_bytes: int = TARGET_PARTITION_BYTES) -> dict:
    """Partition settings for a job reading about ``input_bytes`` on ``total_cores`` cores.

    Shuffles start with one partition per ``target_bytes`` of input (at least
    two per core) and adaptive execution merges the small ones, so a 100 TB job
    starts near 800 k shuffle partitions instead of Spark's default of 200 and
    never has to fit a partition many times larger than the target.
    """
    partitions = max(2 * total_cores, -(-int(input_bytes) // int(target_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
    }


def build_session(app_name: str = "lakekit", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; all day boundaries in lakekit are UTC days."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


_LOCAL_SHARED: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only when that is unset (a local
    session, as in tests) is a fresh folder made under the system temp directory;
    it is remembered per application so later calls agree.  On a cluster, whose
    machines would each see another folder, an unset folder is an error.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        app = sc.applicationId
        path = _LOCAL_SHARED.get(app)
        if path is None:
            path = tempfile.mkdtemp(prefix="lakekit-")
            _LOCAL_SHARED[app] = path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path.rstrip("/") + "/rdd-checkpoints")
    return path


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, empty sub-folder of the shared folder for one job run."""
    root = shared_dir(spark)
    if "://" in root and not root.startswith("file:"):
        import uuid

        return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    root = root[len("file:"):] if root.startswith("file:") else root
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=root)
