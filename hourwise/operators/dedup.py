"""Deduplication operators: one row per event, one CRM version per device.

Both are written as ``row_number() == 1`` over a window.  Spark plans that
as a partial ``WindowGroupLimit`` before the shuffle and a final one after
it, so a key with very many copies is cut to one row per map task before it
is shuffled and cannot overload a single reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourwise.functions.time import to_second
from hourwise.settings import KEYS

# Copies of an event are ordered by arrival; if two copies arrived at the
# same time but disagree, the field values decide, so the choice is stable.
_EVENT_TIEBREAK = (
    "event_ts",
    "user_id",
    "prosthesis_id",
    "event_type",
    "signal_level",
    "noise_level",
    "battery_level",
)


def _first_per(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def canonical_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: its first delivery (earliest ``received_at``).

    Redelivered copies repeat the event's fields, so every measure computed
    from the result counts each event once.  Columns are kept as they are.
    """
    order = [F.col("received_at").asc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in _EVENT_TIEBREAK if c in events.columns
    ]
    return _first_per(events, ["event_id"], order)


# Size of the bitmap of event ids: so many words of 64 bits, at most 16 MB for every executor.
_ID_WORDS = 1 << 20


def _id_bit(event_id: Column) -> tuple[Column, Column]:
    """(word, the word with only the id's bit set) of the bitmap."""
    hashed = F.xxhash64(event_id)
    bit = F.shiftrightunsigned(hashed, 58).cast("int")
    return F.pmod(hashed, F.lit(_ID_WORDS)), F.call_function("shiftleft", F.lit(1).cast("long"), bit)


def _ids_bitmap(ids: DataFrame) -> DataFrame:
    """The bitmap of the ``event_id`` values of ``ids``, to be broadcast."""
    word, bit = _id_bit(F.col("event_id"))
    return F.broadcast(ids.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits")))


def _in_bitmap() -> Column:
    word, bit = _id_bit(F.col("event_id"))
    return (word == F.col("_word")) & (bit.bitwiseAND(F.col("_bits")) != 0)


def first_deliveries(events: DataFrame) -> DataFrame:
    """``canonical_events`` of a stored table that holds few copies, without moving most of its rows.

    Ids alone are shuffled to find those that occur more than once. Only events that meet the bitmap of
    these ids are ranked; all others are the one copy of their event. The table is read three times.
    Nearly all ids differ, so they are counted after they were dealt out and not in each scan as well.
    """
    repeated = events.select("event_id").repartition("event_id").groupBy("event_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    bitmap = _ids_bitmap(repeated)
    return events.join(bitmap, _in_bitmap(), "left_anti").unionByName(canonical_events(events.join(bitmap, _in_bitmap(), "left_semi")))


def deliveries_of(events: DataFrame, user_id: str) -> DataFrame:
    """All copies of the events that name ``user_id`` in at least one copy.

    Deduplicating these rows keeps the same copies of the user's events as
    deduplicating the whole table, without sorting everyone else's.  Other
    users' rows are first checked against a bitmap of the user's event ids, so
    few of them are shuffled: 7 % at 5 million events of the user, half at 50
    million.  The stored mart answers for users with still more.
    """
    theirs = F.col("user_id").eqNullSafe(F.lit(user_id))
    own, others = events.where(theirs), events.where(~theirs)
    maybe = others.join(_ids_bitmap(own), _in_bitmap(), "left_semi")
    ids = own.select(F.col("event_id").alias("_id")).distinct()
    return own.unionByName(maybe.join(ids, F.col("event_id").eqNullSafe(F.col("_id")), "left_semi"))


def crm_versions(snapshots: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """All known CRM versions, with the current CRM as one load after the last.

    ``load_seq`` of the current rows is null and ``is_current`` is true; the
    ordering in :func:`latest_crm` ranks them above every staged load.
    """
    attrs = ["user_id", "prosthesis_id", "client_name", "email", "country", "updated_at"]
    staged = snapshots.select(
        F.col("load_seq").cast("long"), *attrs, F.lit(False).alias("is_current")
    )
    if current is None:
        return staged
    now = current.select(F.lit(None).cast("long").alias("load_seq"), *attrs, F.lit(True).alias("is_current"))
    return staged.unionByName(now)


def latest_crm(versions: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """The whole latest version per device.

    The greatest ``updated_at`` truncated to whole seconds wins; a tie goes
    to the later load (the current CRM counts as the latest load).  All
    attributes come from that one row, never a per-column maximum.
    """
    order = [
        to_second("updated_at").desc_nulls_last(),
        F.col("is_current").desc(),
        F.col("load_seq").desc_nulls_last(),
    ]
    return _first_per(versions, list(keys), order)


def latest_per_key(
    df: DataFrame, keys: list[str], order: list[Column]
) -> DataFrame:
    """The first row per key in the given order (general form of the above)."""
    return _first_per(df, keys, order)
