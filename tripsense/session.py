"""Session helpers: a tuned local session for development, and the shared work folder.

On a cluster the session comes from the platform; jobs only read settings from
it. Jobs that must materialise files (landing files, exports, tables, stream
checkpoints) write under the shared folder named by ``spark.checkpoint.dir``,
which every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(
    cores: int = 8,
    shuffle_partitions: int | None = None,
    app: str = "tripsense",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A local session sized for development and tests (UI off, AQE on, UTC)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` when the session has one. Where it is unset,
    a ``_checkpoints`` folder under the session's warehouse directory is set as
    the checkpoint folder. A cluster whose warehouse is a plain local path must
    name the folder itself: its executors could not read each other's files.
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not sc.master.startswith("local") and warehouse.startswith(("/", "file:")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        conf_dir = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(conf_dir)
    return sc._jsc.sc().getCheckpointDir().get()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder for one job run.

    The folder is not created here; Spark writers create it. Each run gets its
    own path, so a job never overwrites or removes files it did not make.
    """
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/tripsense/{purpose}-{uuid.uuid4().hex[:12]}"
