"""SparkSession construction and shared-storage settings."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Settings every job relies on: adaptive execution for runtime join choice,
# partition coalescing and skew splitting; UTC so dates never shift.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "visalens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the package defaults; extra ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def file_stream(spark: SparkSession, max_files_per_trigger: int | None = None) -> DataStreamReader:
    """A stream reader whose batches take all new files, or at most so many if a number is given."""
    reader = spark.readStream
    return reader if max_files_per_trigger is None else reader.option("maxFilesPerTrigger", max_files_per_trigger)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it, so the
    setting must name storage every executor can reach.  It is read from the
    session; callers that run without a cluster (tests, a laptop) set it first.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that checkpoint"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")
