"""Session settings and the shared folder jobs write to.

Jobs that write intermediate or final tables put them under the shared folder
the cluster names in ``spark.checkpoint.dir``. That folder is read from the
session; only a local session with no setting gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: A task per listed folder would cost more than the listing itself: the history has one for each date.
LISTING_TASKS = ("spark.sql.sources.parallelPartitionDiscovery.parallelism", "32")

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    LISTING_TASKS[0]: LISTING_TASKS[1],
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "marquee") -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UTC session time zone."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let the session list many folders in a few tasks, unless it has a setting of its own."""
    name, tasks = LISTING_TASKS
    if spark.conf.get(name) == "10000":  # Spark's default
        spark.conf.set(name, tasks)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    A local session without a setting gets a fresh folder on this machine; on a
    cluster a missing setting is an error, since executors could not share a
    machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-checkpoints-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder no other run uses, under the shared folder."""
    return f"{shared_dir(spark)}/marquee/{label}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """The rows written as Parquet to the shared folder and read back.

    This cuts the lineage: a lost executor costs no recomputation of what came before.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
