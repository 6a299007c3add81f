"""Session helpers: the shared work folder, the run clock and default settings."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WORK_DIR_CONF = "sightline.work.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder used for checkpoints, staged and published tables.

    The folder is ``sightline.work.dir`` when set, else the session's checkpoint
    directory (``spark.checkpoint.dir``).  Only a local-mode session with neither
    setting gets a fresh temporary folder; a cluster session must name a shared
    folder, because executors on other machines cannot see a local one.
    """
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    sc = spark.sparkContext
    checkpoint = sc.getCheckpointDir()
    if checkpoint is None:
        configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None
        )
        if configured is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; name a folder that every executor can reach"
                )
            configured = tempfile.mkdtemp(prefix="sightline-")
        sc.setCheckpointDir(configured)
        checkpoint = sc.getCheckpointDir()
    return (explicit or checkpoint).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the work root for one run of a job."""
    return f"{work_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def run_clock(as_of: _dt.datetime | None = None) -> _dt.datetime:
    """The run's time, to the whole second, as a naive UTC timestamp."""
    if as_of is None:
        as_of = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    elif as_of.tzinfo is not None:
        as_of = as_of.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return as_of.replace(microsecond=0)


def run_stamp(as_of: _dt.datetime | None = None) -> Column:
    """The run's time as a ``timestamp_ntz`` literal, the same in every session time zone."""
    return F.lit(run_clock(as_of).isoformat()).cast("timestamp_ntz")


def run_date(as_of: _dt.date | _dt.datetime | None = None) -> _dt.date:
    """The run's calendar date (UTC)."""
    if as_of is None:
        return run_clock().date()
    if isinstance(as_of, _dt.datetime):
        return run_clock(as_of).date()
    return as_of


def recommended_conf() -> dict[str, str]:
    """Settings this library is tuned for.  Callers apply them when building a session."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Python workers make outbound calls in the weather fetch; a speculative copy
        # of a task would repeat them.
        "spark.speculation": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
