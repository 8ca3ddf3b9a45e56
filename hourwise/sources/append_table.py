"""A Parquet table registered over a folder, created if absent, appended to.

Used for stream sinks: appends are plain inserts, and ``replace_partitions``
overwrites only the partition of one stream batch, so a replayed batch
replaces its own earlier output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hourwise.sources.schemas import ddl
from hourwise.sources.tables import create_table, database_for, fresh_table, insert_rows


class AppendTable:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: T.StructType,
        partitions: tuple[str, ...],
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.table = f"`{database_for(self.root)}`.`{name}`"
        self.schema = schema
        self.partitions = partitions

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def ensure(self) -> AppendTable:
        create_table(self.spark, self.root, self.name, ddl(self.schema), self.partitions)
        return self

    def read(self) -> DataFrame:
        return fresh_table(self.spark, self.table)

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        ordered = [c for c in self.columns if c not in self.partitions] + list(self.partitions)
        verb = "OVERWRITE" if overwrite else "INTO"
        spec = f" PARTITION ({', '.join(self.partitions)})" if overwrite else ""
        insert_rows(
            rows.select(*ordered),
            f"INSERT {verb} TABLE {self.table}{spec} SELECT * FROM {{rows}}",
            dynamic=overwrite,
        )

    def append(self, rows: DataFrame) -> None:
        self._insert(rows, overwrite=False)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``; others are kept."""
        self._insert(rows, overwrite=True)
