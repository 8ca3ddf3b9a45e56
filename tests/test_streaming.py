"""Streams over several delivery files, with a stop and restart in between."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from hourwise.settings import new_output_dir
from hourwise.sources.append_table import AppendTable
from hourwise.sources.event_store import EventStore
from hourwise.sources.readers import Sources
from hourwise.streaming import feeds
from tests.conftest import data_dir


def _split_by_arrival(spark, source_root: str, parts: int) -> list[DataFrame]:
    events = Sources(spark, source_root).events()
    cut = events.select(F.percentile_approx(F.unix_micros(F.col("received_at").cast("timestamp")), [i / parts for i in range(1, parts)]).alias("q")).first().q
    bounds = [None, *cut, None]
    slices = []
    for low, high in zip(bounds, bounds[1:]):
        micros = F.unix_micros(F.col("received_at").cast("timestamp"))
        cond = F.lit(True)
        if low is not None:
            cond = cond & (micros > low)
        if high is not None:
            cond = cond & (micros <= high)
        slices.append(events.where(cond))
    return slices


def _land(df, folder: str, name: str) -> None:
    scratch = tempfile.mkdtemp(prefix="hourwise-land-")
    df.coalesce(1).write.mode("overwrite").parquet(scratch)
    part = [f for f in os.listdir(scratch) if f.endswith(".parquet")][0]
    os.replace(os.path.join(scratch, part), os.path.join(folder, name))


@pytest.fixture(scope="module")
def landing(spark):
    """Deliveries of sf0.001 in four arrival slices; the last slice is repeated."""
    slices = _split_by_arrival(spark, data_dir("sf0.001"), 3)
    return slices + [slices[1]]


def test_replayed_batch_changes_nothing(spark):
    root = new_output_dir(spark, "test-replay")
    store = EventStore(spark, root).ensure()
    events = Sources(spark, data_dir("sf0.001")).events()
    store.load(events)
    first = store.read().count()
    store.load(events)
    assert store.read().count() == first == events.select("event_id").distinct().count()


def test_low_battery_totals_survive_a_crash_at_any_point(spark, tmp_path):
    """A batch is replayed after the ledger was stored in part, and after all but the sink was."""
    from hourwise.sources.append_table import AppendTable
    from hourwise.sources.event_store import EventStore
    from hourwise.streaming import feeds

    events = [f"({i}L, timestamp_ntz'2025-04-01 10:{i:02d}:00', 'u', 'p', 'other', 1D, 1D, 5, timestamp_ntz'2025-04-01 10:59:00')" for i in range(10)]
    names = "event_id, event_ts, user_id, prosthesis_id, event_type, signal_level, noise_level, battery_level, received_at"
    batch = spark.sql(f"SELECT * FROM VALUES {', '.join(events)} AS t({names})")
    for case, stored in (("part", batch.where("event_id < 6")), ("whole", batch)):
        root = str(tmp_path / case)
        store = EventStore(spark, root, "ledger").ensure()
        deltas = AppendTable(spark, root, "deltas", feeds.LOW_BATTERY_DELTAS, ("batch_id",)).ensure()
        store.load(stored, 0)  # the crash came after this
        batch.write.parquet(f"{root}/landing")
        stream = spark.readStream.schema(batch.schema).parquet(f"{root}/landing")
        feeds.low_battery_stream(store, deltas, stream, f"{root}/checkpoint")
        assert [r.low_events for r in feeds.low_battery_alerts_of(deltas.read()).collect()] == [10]
