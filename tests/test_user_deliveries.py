"""Picking one user's deliveries before deduplication. The events are made up for the test."""

from __future__ import annotations

from hourwise.operators.dedup import canonical_events, deliveries_of, first_deliveries
from hourwise.sources.schemas import TELEMETRY_EVENTS
from tests.fixtures import event


def test_copies_under_another_user_still_decide_whose_event_it_is(spark):
    sent = lambda i, user, received: event(i, "2025-01-01 10:00", user, "d1", "other", 1.0, 1.0, 50, received)
    rows = [
        sent(1, "a", "2025-01-01 10:05"), sent(1, "b", "2025-01-01 10:01"),  # first sent as b
        sent(2, "a", "2025-01-01 10:01"), sent(2, None, "2025-01-01 10:05"),  # first sent as a
        sent(None, "a", "2025-01-01 10:05"), sent(None, "b", "2025-01-01 10:01"),
        *(sent(i, "b", "2025-01-01 10:01") for i in range(3, 2000)),
    ]
    events = spark.createDataFrame(rows, TELEMETRY_EVENTS)
    found = deliveries_of(events, "a")
    assert found.count() == 6
    assert [r.event_id for r in canonical_events(found).where("user_id = 'a'").collect()] == [2]
    assert deliveries_of(events, "nobody").count() == 0


def test_stored_events_are_deduplicated_without_shuffling_them_all(spark):
    # Made up for the test: an event that came once, one delivered twice, one repeated as a whole, and two without an id.
    rows = [
        event(1, "2025-01-01 10:00", "a", "d1", "other", 1.0, 1.0, 50),
        event(2, "2025-01-01 10:00", "a", "d1", "other", 1.0, 1.0, 50, "2025-01-01 12:00"),
        event(2, "2025-01-01 10:00", "b", "d1", "other", 1.0, 1.0, 50, "2025-01-01 11:00"),
        event(3, "2025-01-01 10:00", "a", "d2", "error", None, 1.0, 50),
        event(3, "2025-01-01 10:00", "a", "d2", "error", None, 1.0, 50),
        event(None, "2025-01-01 10:00", "c", "d3", "other", 1.0, 1.0, 50),
        event(None, "2025-01-01 09:00", "c", "d3", "other", 1.0, 1.0, 50),
    ]
    events = spark.createDataFrame(rows, TELEMETRY_EVENTS)
    found = sorted(map(str, first_deliveries(events).collect()))
    assert found == sorted(map(str, canonical_events(events).collect())) and len(found) == 4
