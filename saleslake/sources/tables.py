"""Stored keyed tables: sales by default, or any with a schema of its own.

A table is a catalog table over Parquet. Each load writes a complete new snapshot
into a fresh folder and then repoints the table with ``ALTER TABLE ... SET LOCATION``,
so readers see the old contents or the new ones, never a half-written or empty table,
and a failed load leaves the table untouched. Rules are checked before any write.

With ``buckets`` each snapshot is instead a table bucketed by the key, and the table's
name is a view in the catalog, seen by every session, that is switched to the newest
snapshot in one step. Reading the view
gives rows already hash-partitioned by the key, so an upsert that partitions its batch
rows the same way merges them without shuffling the stored table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from saleslake.operators.validation import SALES_SCHEMA


class StoredTable:
    """A catalog table whose contents are replaced snapshot by snapshot."""

    def __init__(self, spark: SparkSession, name: str, root: str, schema: str = SALES_SCHEMA,
                 buckets: int | None = None, key: str = "order_id"):
        self.spark = spark
        self.name = name
        self.root = root.rstrip("/")
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.buckets = buckets
        self.key = key

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def ensure(self, initial_location: str | None = None) -> "StoredTable":
        """Create the table if absent (empty, or over ``initial_location``); never alter it."""
        if not self.exists():
            location = initial_location
            if location is None:
                location = self._new_location()
                self.spark.createDataFrame([], self.schema).write.parquet(location)
            target = f"{self.name}__initial" if self.buckets else self.name
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {target} ({self.schema}) USING parquet "
                f"LOCATION '{location}'")
            if self.buckets:
                self._point_to(target)
        return self

    def _point_to(self, snapshot: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS SELECT * FROM {snapshot}")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def _new_location(self) -> str:
        return f"{self.root}/{self.name}/snapshot-{uuid.uuid4().hex[:12]}"

    def replace(self, contents: DataFrame) -> str:
        """Write ``contents`` as the new snapshot and switch the table to it in one step."""
        location = self._new_location()
        if self.buckets:
            snapshot = f"{self.name}__{location.rsplit('-', 1)[-1]}"
            (contents.select(*self.columns).write.bucketBy(self.buckets, self.key).sortBy(self.key)
             .option("path", location).saveAsTable(snapshot))
            self._point_to(snapshot)
            return location
        contents.select(*self.columns).write.parquet(location)
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(self.name)
        return location
