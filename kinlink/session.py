"""Session settings and the few runtime helpers the jobs share.

* ``build_session`` gives a session with adaptive execution, skew-join
  splitting and UTC time, for the command line and for tests.
* ``checkpoint_dir`` / ``reliable_checkpoint`` cut lineage into the shared
  folder named by ``spark.checkpoint.dir``. Only a local-mode session without
  that setting gets a fresh temporary folder; a cluster must name one.
* ``broadcast_if_small`` broadcasts a join side only after proving its row
  count is below a bound, and otherwise leaves the join to a shuffle that can
  split hot keys.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a join side may hold to be broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def build_session(app_name: str = "kinlink", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.ansi.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set from ``spark.checkpoint.dir``.

    A local-mode session with no setting gets a fresh temporary folder, since
    its executors share the machine; anywhere else the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="kinlink-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint folder for tables a job writes."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where two consumers must see identical rows (for example IDs that
    depend on sampled range bounds) and where a lost executor must not force a
    recomputation of everything upstream.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most ``max_rows`` rows.

    A larger side is written first: adaptive execution splits a hot key of the other
    side only where this one isn't an aggregate on the same key."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else reliable_checkpoint(df)
