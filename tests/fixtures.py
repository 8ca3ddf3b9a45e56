"""Small hand-built source tables for behaviour tests.

All names, emails and events here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

from hourwise.sources.schemas import SOURCE_SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def event(event_id, when, user, device, kind, signal, noise, battery, received=None):
    stamp = ts(when)
    return (event_id, stamp, user, device, kind, signal, noise, battery,
            ts(received) if received else stamp + dt.timedelta(minutes=1))


# The window under test is [2024-01-31 23:00, 2024-02-01 00:00).
EDGE_EVENTS = [
    event(1, "2024-01-31 22:59:59.999999", "a", "d1", "movement", 1.0, 1.0, 50),
    event(2, "2024-01-31 23:00:00", "a", "d1", "movement", 10.0, None, 14),
    event(3, "2024-01-31 23:30:00", "a", "d1", "error", None, None, 15),
    event(4, "2024-01-31 23:59:59.999999", "a", "d1", "Movement", 20.0, None, None),
    event(5, "2024-02-01 00:00:00", "a", "d1", "movement", 99.0, 9.0, 0),
    event(6, "2024-01-31 23:10:00", "a", "d2", "other", 5.0, 2.0, 0),
    event(7, "2024-01-31 23:20:00", "b", "d1", "error", 7.0, 3.0, 100),
]


def crm_version(load, user, device, name, email, country, updated):
    loaded = ts("2024-01-05 00:00:00") + dt.timedelta(days=load)
    return (load, loaded, user, device, name, email, country, ts(updated))


EDGE_SNAPSHOTS = [
    crm_version(1, "a", "d1", 'Doe, "J"', None, "RU", "2024-01-02 00:00:00"),
    crm_version(3, "a", "d1", "Old", "old@example.com", "RU", "2024-01-01 00:00:00"),
    crm_version(1, "b", "d1", "First", "b@example.com", "EU", "2024-01-01 00:00:00"),
    crm_version(2, "b", "d1", "O'Neil", "b@example.com", None, "2024-01-01 00:00:00"),
    crm_version(1, "c", "d9", "Idle", "c@example.com", "EU", "2024-01-01 00:00:00"),
]


def write_sources(spark: SparkSession, tables: dict[str, list[tuple]]) -> str:
    """Write the given rows as a source folder; missing tables are empty."""
    root = tempfile.mkdtemp(prefix="hourwise-src-")
    for name, schema in SOURCE_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root
