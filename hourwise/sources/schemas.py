"""Declared schemas of the source tables and of the warehouse tables.

Sources are read with these schemas rather than inferred ones, so a type
drift in a delivered file fails loudly instead of changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TELEMETRY_EVENTS = _schema(
    ("event_id", _L),
    ("event_ts", _TS),
    ("user_id", _S),
    ("prosthesis_id", _S),
    ("event_type", _S),
    ("signal_level", _D),
    ("noise_level", _D),
    ("battery_level", _I),
    ("received_at", _TS),
)

CRM_USERS = _schema(
    ("user_id", _S),
    ("prosthesis_id", _S),
    ("client_name", _S),
    ("email", _S),
    ("country", _S),
    ("updated_at", _TS),
)

CRM_SNAPSHOTS = _schema(("load_seq", _L), ("loaded_at", _TS), *[(f.name, f.dataType) for f in CRM_USERS])

CRM_UPSERTS = _schema(
    ("batch_id", _L),
    ("submitted_at", _TS),
    ("user_id", _S),
    ("prosthesis_id", _S),
    ("client_name", _S),
    ("email", _S),
    ("country", _S),
    ("updated_at", _TS),
)

REPORT_REQUESTS = _schema(
    ("request_id", _L),
    ("requested_at", _TS),
    ("user_id", _S),
    ("from_ts", _TS),
    ("to_ts", _TS),
    ("format", _S),
)

ETL_RUNS = _schema(
    ("run_id", _L),
    ("run_type", _S),
    ("data_interval_start", _TS),
    ("data_interval_end", _TS),
    ("state", _S),
    ("started_at", _TS),
    ("ended_at", _TS),
    ("try_number", _I),
)

# The staged hourly rollup: one row per window, user and device.
ROLLUP = _schema(
    ("period_start", _TS),
    ("period_end", _TS),
    ("user_id", _S),
    ("prosthesis_id", _S),
    ("telemetry_events_count", _L),
    ("movements_count", _L),
    ("avg_signal_level", _D),
    ("avg_noise_level", _D),
    ("errors_count", _L),
    ("battery_low_events", _L),
)

# The reporting mart: the rollup plus three CRM attributes; also report order.
MART = _schema(
    ("period_start", _TS),
    ("period_end", _TS),
    ("user_id", _S),
    ("prosthesis_id", _S),
    ("crm_client_name", _S),
    ("crm_email", _S),
    ("crm_country", _S),
    ("telemetry_events_count", _L),
    ("movements_count", _L),
    ("avg_signal_level", _D),
    ("avg_noise_level", _D),
    ("errors_count", _L),
    ("battery_low_events", _L),
)

# CRM staging: every extract of the CRM, one load per extract.
CRM_STAGING = CRM_SNAPSHOTS

# The latest CRM version of every device, as known after each load.
CRM_LATEST = _schema(
    ("as_of_load", _L),
    ("user_id", _S),
    ("prosthesis_id", _S),
    ("load_seq", _L),
    ("client_name", _S),
    ("email", _S),
    ("country", _S),
    ("updated_at", _TS),
)

MART_COLUMNS = MART.fieldNames()
ROLLUP_COLUMNS = ROLLUP.fieldNames()

SOURCE_SCHEMAS = {
    "telemetry_events": TELEMETRY_EVENTS,
    "crm_users": CRM_USERS,
    "crm_snapshots": CRM_SNAPSHOTS,
    "crm_upserts": CRM_UPSERTS,
    "report_requests": REPORT_REQUESTS,
    "etl_runs": ETL_RUNS,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def ddl(schema: T.StructType) -> str:
    """Column list for ``CREATE TABLE``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
