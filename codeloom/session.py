"""Session settings and checkpoint handling shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution picks broadcast versus
# sort-merge joins from measured sizes at run time, splits skewed join
# partitions (one list may hold a third of all lines) and coalesces small
# shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Spark deletes checkpoint files of intermediates once they are unused.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "codeloom",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` from the session. Only a local-mode
    session without that setting gets a fresh temporary folder; a cluster
    session must name a shared folder, since executors on other machines
    cannot see a local one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="codeloom-checkpoint-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Used for intermediates that several later steps consume (parsed list
    rows, matched patterns): without it each consumer would parse the list
    table again. The checkpoint is reliable storage, so a lost executor
    costs a re-read, not a re-parse, and the plan's lineage stops here.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def without_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the shuffle files of each query that is written in this block as soon as it ends.

    Otherwise they stay until the driver happens to collect its garbage, and
    a job of many queries holds the files of all of them.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def store(df):
    """As :func:`materialize`, but as Parquet files, whose size Spark knows before it plans a join.

    A small result is then broadcast to a large table that is read next,
    which need not be shuffled; a large one is joined by a shuffle. The files
    stay in the checkpoint folder.
    """
    path = f"{checkpoint_root(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
