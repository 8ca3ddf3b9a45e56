"""The warehouse: CRM staging, latest CRM versions, the staged hourly rollup and the mart.

Tables are Parquet tables registered in the session catalog over a folder
given by the caller.  The rollup and the mart are partitioned by
``period_month`` (``yyyyMM`` of the window start) and ``period_hour``
(``yyyyMMddHH``), so one processing window is exactly one partition:

* replacing a window is a static-partition ``INSERT OVERWRITE``, which also
  clears the window when the new rows are empty;
* a range of windows is replaced with a dynamic overwrite, and windows of
  the range that no longer have rows are cleared one by one;
* readers filtering on a window get partition pruning.

CRM staging is partitioned by ``load_seq``: each extract is one partition.
The latest versions are partitioned by the load that they are known after.
One writer per table is assumed; readers see no atomic swap.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.functions.time import hour_key, month_key
from hourwise.settings import KEYS, new_output_dir
from hourwise.sources.schemas import CRM_LATEST, CRM_STAGING, MART, ROLLUP, ddl

STAGING = "crm_staging"
LATEST = "crm_latest"
ROLLUP_TABLE = "telemetry_hourly"
MART_TABLE = "report_mart_user_telemetry_hourly"

_LAYOUT = {
    STAGING: (CRM_STAGING, ("load_seq",)),
    LATEST: (CRM_LATEST, ("as_of_load",)),
    ROLLUP_TABLE: (ROLLUP, ("period_month", "period_hour")),
    MART_TABLE: (MART, ("period_month", "period_hour")),
}


# One task sorts rows of about so many shuffled bytes; in memory they take several times as much.
SORTED_PART = "16m"
_ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a session configuration for the duration of a block."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


@contextlib.contextmanager
def small_parts(spark: SparkSession):
    """Let each task sort few shuffled rows, so that they fit its memory and are not spilled to disk.

    Adaptive execution otherwise joins parts until a task has 64 MB. A size that the session sets is kept.
    """
    own = spark.conf.get(_ADVISORY_SIZE, None)
    with session_conf(spark, _ADVISORY_SIZE, own or SORTED_PART):
        yield


@contextlib.contextmanager
def spread_small_writes(spark: SparkSession):
    """Let a rebalanced write of little data use all task slots.

    Adaptive execution otherwise joins partitions up to a minimum size, so
    one task would write all the files of a small table in turn.
    """
    with session_conf(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b"):
        yield


def insert_rows(rows: DataFrame, statement: str, dynamic: bool = False) -> None:
    """Run ``statement`` with ``{rows}`` standing for the rows to insert.

    The rows are exposed as a temporary view of their own session (inside
    a stream's batch function that is the stream's session), and dynamic
    partition overwrite is switched on for the statement when asked.
    """
    session = rows.sparkSession
    view = f"hourwise_rows_{uuid.uuid4().hex}"
    rows.createOrReplaceTempView(view)
    try:
        with small_parts(session):
            if dynamic:
                with session_conf(session, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
                    session.sql(statement.format(rows=view))
            else:
                session.sql(statement.format(rows=view))
    finally:
        session.catalog.dropTempView(view)


def fresh_table(spark: SparkSession, qualified: str) -> DataFrame:
    """Read a catalog table with its file listing refreshed.

    Stream batches write through the stream's own session, so another
    session may still hold the table's earlier file listing.
    """
    spark.catalog.refreshTable(qualified)
    return spark.table(qualified)


def database_for(root: str) -> str:
    """The catalog database of the tables below ``root`` (one per root)."""
    return "hourwise_" + hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]


def create_table(spark: SparkSession, root: str, name: str, columns: str, partitions: tuple[str, ...]) -> str:
    """Create table ``name`` over ``root/name`` if absent; return its qualified name.

    Existing files are kept: a table created over a folder that already
    holds partitions reads them, because they are recovered from the
    folder layout.  A folder that does not exist yet is an empty table.
    """
    root = root.rstrip("/")
    database = database_for(root)
    qualified = f"{database}.{name}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/_catalog'")
    if not spark.catalog.tableExists(qualified):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet OPTIONS (compression 'zstd') "
            f"PARTITIONED BY ({', '.join(partitions)}) LOCATION '{root}/{name}'"
        )
        try:
            spark.catalog.recoverPartitions(qualified)
        except Exception as err:
            if "does not exist" not in str(err):
                raise
    return qualified


def rewrite_partitions(
    table: DataFrame, qualified: str, partitions: tuple[str, ...], changed: DataFrame, rewrite: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace the partitions of ``qualified`` that hold ``changed`` rows by what ``rewrite`` makes of them.

    ``table`` is the whole table with its partition columns, and ``changed`` a selection from it. All
    other partitions keep their files. The new rows are stored first, because a table cannot be
    overwritten by a query that reads it, and are returned. A run that was stopped can be repeated.
    """
    spark = table.sparkSession
    scratch = new_output_dir(spark, "rewrite_partitions")
    changed.select(*partitions).distinct().write.mode("errorifexists").parquet(f"{scratch}/partitions")
    touched = spark.read.parquet(f"{scratch}/partitions")
    with small_parts(spark):
        rewritten = rewrite(table.join(touched, list(partitions), "left_semi").select(*table.columns))
        rewritten.write.mode("errorifexists").parquet(f"{scratch}/rows", compression="zstd")
    rows = spark.read.schema(table.schema).parquet(f"{scratch}/rows")
    columns = ", ".join(partitions)
    with spread_small_writes(spark):
        spread = rows.hint("rebalance", *map(F.col, partitions)).sortWithinPartitions(*partitions, *KEYS)
        insert_rows(spread, f"INSERT OVERWRITE TABLE {qualified} PARTITION ({columns}) SELECT * FROM {{rows}}", dynamic=True)
    # A partition that lost all its rows is not overwritten by the above.
    values = ", ".join(f"`{c}`" for c in table.columns if c not in partitions)
    for row in touched.join(rows, list(partitions), "left_anti").collect():
        spec = ", ".join(f"{name}={row[name]}" for name in partitions)
        insert_rows(rows.where("false"), f"INSERT OVERWRITE TABLE {qualified} PARTITION ({spec}) SELECT {values} FROM {{rows}}")
    return rows


def window_partition(start: dt.datetime) -> tuple[int, int]:
    """``(period_month, period_hour)`` of a window starting at ``start``."""
    return start.year * 100 + start.month, int(start.strftime("%Y%m%d%H"))


def check_aligned(start: dt.datetime) -> None:
    """Reject a window start that is not on a whole hour."""
    if start.minute or start.second or start.microsecond:
        raise ValueError(f"window start {start} is not on a whole hour")


class Warehouse:
    """The warehouse tables below one root folder.

    Each root gets its own catalog database, so several warehouses can be
    open in one session.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database_for(self.root)

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def location(self, table: str) -> str:
        return f"{self.root}/{table}"

    def ensure_tables(self) -> Warehouse:
        """Create the tables if absent; existing data is kept."""
        for table, (schema, partitions) in _LAYOUT.items():
            extra = "".join(f", `{p}` {'bigint' if p == 'period_hour' else 'int'}" for p in partitions if p not in schema.fieldNames())
            create_table(self.spark, self.root, table, ddl(schema) + extra, partitions)
        return self

    # -- reads -----------------------------------------------------------

    def read(self, table: str) -> DataFrame:
        schema, _ = _LAYOUT[table]
        return fresh_table(self.spark, self.name(table)).select(*schema.fieldNames())

    def read_windows(
        self, table: str, start: dt.datetime | None = None, end: dt.datetime | None = None
    ) -> DataFrame:
        """Rows of windows starting in ``[start, end)``, with partition pruning."""
        df = fresh_table(self.spark, self.name(table))
        if start is not None:
            df = df.where(F.col("period_hour") >= window_partition(start)[1])
        if end is not None:
            df = df.where(F.col("period_hour") < window_partition(end)[1])
        schema, _ = _LAYOUT[table]
        return df.select(*schema.fieldNames())

    def partitions(self, table: str) -> tuple[str, ...]:
        """Names of the partition columns of ``table``."""
        return _LAYOUT[table][1]

    def partition_values(self, table: str, column: str) -> list[int]:
        """Values of a partition column in the table's partitions (catalog metadata)."""
        self.spark.catalog.refreshTable(self.name(table))
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        out = []
        for row in rows:
            spec = dict(part.split("=", 1) for part in row[0].split("/"))
            if spec[column].lstrip("-").isdigit():  # not the partition of null keys
                out.append(int(spec[column]))
        return out

    # -- writes ----------------------------------------------------------

    def _with_partitions(self, rows: DataFrame, table: str) -> DataFrame:
        schema, _ = _LAYOUT[table]
        return rows.select(
            *schema.fieldNames(),
            month_key("period_start").alias("period_month"),
            hour_key("period_start").alias("period_hour"),
        )

    def replace_window(self, table: str, rows: DataFrame, start: dt.datetime) -> None:
        """Replace one window's partition with ``rows``; empty rows clear it.

        ``rows`` must hold only rows of that window.  Other windows are not
        touched.
        """
        check_aligned(start)
        schema, _ = _LAYOUT[table]
        month, hour = window_partition(start)
        ordered = rows.select(*schema.fieldNames()).hint("rebalance").sortWithinPartitions(*KEYS)
        columns = ", ".join(f"`{c}`" for c in schema.fieldNames())
        insert_rows(
            ordered,
            f"INSERT OVERWRITE TABLE {self.name(table)} "
            f"PARTITION (period_month={month}, period_hour={hour}) "
            f"SELECT {columns} FROM {{rows}}",
        )

    def overwrite_windows(self, table: str, rows: DataFrame) -> None:
        """Replace every window present in ``rows``; other windows stay.

        Rows are dealt out by window, so a small hour is one file.  Spark
        splits an hour above the advisory partition size over several tasks
        and files.  Inside each file rows are sorted by user and device so
        report reads can skip row groups.
        """
        staged = (
            self._with_partitions(rows.hint("rebalance", F.col("period_start")), table)
            .sortWithinPartitions("period_month", "period_hour", *KEYS)
        )
        with spread_small_writes(rows.sparkSession):
            insert_rows(
                staged,
                f"INSERT OVERWRITE TABLE {self.name(table)} "
                f"PARTITION (period_month, period_hour) SELECT * FROM {{rows}}",
                dynamic=True,
            )

    def replace_range(
        self,
        table: str,
        rows: DataFrame,
        start: dt.datetime,
        end: dt.datetime,
        filled: set[int] | None = None,
        scratch: str | None = None,
    ) -> None:
        """Replace every window of ``[start, end)`` with ``rows``.

        Windows of the range without new rows are cleared; windows outside
        the range are left as they are.  ``filled`` names the windows
        (``yyyyMMddHH``) that ``rows`` fills, when the caller knows them;
        otherwise ``rows`` is first written to ``scratch`` (a fresh folder),
        which fixes the result once and tells which windows it fills.
        """
        check_aligned(start)
        check_aligned(end)
        _, low = window_partition(start)
        _, high = window_partition(end)
        before = {h for h in self.partition_values(table, "period_hour") if low <= h < high}
        schema, _ = _LAYOUT[table]
        if filled is None:
            if scratch is None:
                raise ValueError("give the filled windows or a scratch folder")
            staged = self._with_partitions(rows, table).where(
                (F.col("period_hour") >= low) & (F.col("period_hour") < high)
            )
            staged.write.mode("errorifexists").partitionBy("period_month", "period_hour").parquet(scratch)
            fixed = self.spark.read.schema(staged.schema).parquet(scratch)
            filled = {
                int(part.split("=", 1)[1])
                for path in fixed.inputFiles()
                for part in path.split("/")
                if part.startswith("period_hour=")
            }
            rows = fixed.select(*schema.fieldNames())
        self.overwrite_windows(table, rows)
        empty = self.spark.createDataFrame([], schema)
        for hour in sorted(before - set(filled)):
            self.replace_window(table, empty, dt.datetime.strptime(str(hour), "%Y%m%d%H"))

    def append_load(self, rows: DataFrame) -> None:
        """Append one CRM extract to staging (columns in staging order)."""
        columns = ", ".join(c for c in CRM_STAGING.fieldNames() if c != "load_seq")
        insert_rows(
            rows.select(*CRM_STAGING.fieldNames()),
            f"INSERT INTO TABLE {self.name(STAGING)} SELECT {columns}, load_seq FROM {{rows}}",
        )

    def write_latest(self, rows: DataFrame) -> None:
        """Write the latest CRM versions known after one load, replacing a partial write."""
        insert_rows(
            rows.select(*[c for c in CRM_LATEST.fieldNames() if c != "as_of_load"], "as_of_load"),
            f"INSERT OVERWRITE TABLE {self.name(LATEST)} PARTITION (as_of_load) SELECT * FROM {{rows}}",
            dynamic=True,
        )
