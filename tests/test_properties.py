"""Generated event sets: the mart equals a brute-force computation, and its invariants hold.

The events are random and made up for the test.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hourwise.operators.dedup import canonical_events
from hourwise.operators.rollup import rollup_periods
from hourwise.sources.schemas import  TELEMETRY_EVENTS

BASE = dt.datetime(2025, 3, 1)
USERS = ["u1", "u2", "U1", "u1 "]
DEVICES = ["d1", "d2"]
TYPES = ["movement", "error", "other", "Movement", " error", ""]

event_rows = st.lists(
    st.tuples(
        st.integers(1, 40),  # event id; repeats are redeliveries
        st.integers(0, 6 * 60),  # minutes after BASE
        st.sampled_from(USERS),
        st.sampled_from(DEVICES),
        st.sampled_from(TYPES),
        st.one_of(st.none(), st.floats(-1, 9999, allow_nan=False)),
        st.one_of(st.none(), st.floats(0, 100, allow_nan=False)),
        st.one_of(st.none(), st.integers(-1, 255)),
        st.integers(0, 600),  # arrival delay in minutes
    ),
    min_size=0,
    max_size=40,
)


def brute_force(rows):
    """The mart measures per hour, user and device, computed row by row in Python."""
    first = {}
    for r in rows:
        ev_id, minute, user, device, kind, signal, noise, battery, delay = r
        ts = BASE + dt.timedelta(minutes=minute)
        arrived = ts + dt.timedelta(minutes=delay)
        key = (arrived, ts, user, device, kind, signal is not None, signal or 0, noise is not None, noise or 0, battery is not None, battery or 0)
        if ev_id not in first or key < first[ev_id][0]:
            first[ev_id] = (key, (ts, user, device, kind, signal, noise, battery))
    groups = defaultdict(list)
    for _, (ts, user, device, kind, signal, noise, battery) in first.values():
        groups[(ts.replace(minute=0, second=0, microsecond=0), user, device)].append((kind, signal, noise, battery))
    out = {}
    for key, items in groups.items():
        signals = [s for _, s, _, _ in items if s is not None]
        noises = [n for _, _, n, _ in items if n is not None]
        out[key] = (
            len(items),
            sum(k == "movement" for k, *_ in items),
            sum(signals) / len(signals) if signals else 0.0,
            sum(noises) / len(noises) if noises else 0.0,
            sum(k == "error" for k, *_ in items),
            sum(b is not None and b < 15 for *_, b in items),
        )
    return out


def to_events(spark, rows):
    data = [
        (r[0], BASE + dt.timedelta(minutes=r[1]), r[2], r[3], r[4], r[5], r[6], r[7],
         BASE + dt.timedelta(minutes=r[1] + r[8]))
        for r in rows
    ]
    return spark.createDataFrame(data, TELEMETRY_EVENTS)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=event_rows)
def test_rollup_equals_brute_force(spark, rows):
    got = {
        (r.period_start, r.user_id, r.prosthesis_id): (
            r.telemetry_events_count, r.movements_count, r.avg_signal_level,
            r.avg_noise_level, r.errors_count, r.battery_low_events,
        )
        for r in rollup_periods(canonical_events(to_events(spark, rows))).collect()
    }
    expected = brute_force(rows)
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key][:2] == values[:2] and got[key][4:] == values[4:]
        assert abs(got[key][2] - values[2]) < 1e-6 and abs(got[key][3] - values[3]) < 1e-6
    assert sum(v[0] for v in got.values()) == len({r[0] for r in rows})
