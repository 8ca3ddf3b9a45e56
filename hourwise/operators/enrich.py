"""Enrich the rollup with CRM attributes to form the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.functions.text import empty_if_null
from hourwise.settings import KEYS
from hourwise.sources.schemas import MART_COLUMNS

CRM_ATTRIBUTES = ("client_name", "email", "country")


def enrich(rollup: DataFrame, crm: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Left join the rollup to one CRM row per device; project the mart.

    Telemetry without a CRM record stays, with '' attributes, and a null
    attribute also becomes ''; devices without telemetry give no row.  The
    CRM side is not forced to broadcast: it grows with the fleet, so the
    join strategy is left to the optimizer and adaptive execution.
    """
    attrs = crm.select(*keys, *[F.col(a).alias(f"crm_{a}") for a in CRM_ATTRIBUTES])
    joined = rollup.join(attrs, list(keys), "left")
    return joined.select(
        *[
            empty_if_null(c).alias(c) if c.startswith("crm_") else F.col(c)
            for c in MART_COLUMNS
        ]
    )
