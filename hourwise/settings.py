"""Defaults shared by the jobs, and the location of job output.

Every default is also a keyword argument of the function that uses it, so a
caller can override it per call.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# The entity key of every device-level table: a user can own several devices.
KEYS = ("user_id", "prosthesis_id")

# A battery reading strictly below this percentage is "low".
BATTERY_LOW_THRESHOLD = 15

# A report returns at most this many rows, newest first.
REPORT_LIMIT = 5000

# Event types counted by the mart; anything else only counts in the total.
MOVEMENT = "movement"
ERROR = "error"
CANONICAL_EVENT_TYPES = ("movement", "error", "other")

# Report formats the service answers; a missing format means JSON.
REPORT_FORMATS = ("json", "csv")
DEFAULT_REPORT_FORMAT = "json"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables, stream checkpoints and documents below it, so
    every executor and a restarted driver see the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share; "
            "hourwise writes its tables and stream checkpoints below it"
        )
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/hourwise/{job}/{uuid.uuid4().hex}"
