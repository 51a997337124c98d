"""A catalog database of Snappy-compressed ORC tables."""

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.operators.relational import align_to_schema
from starloom.runtime import files
from starloom.runtime.scratch import new_folder
from starloom.runtime.session import get_shuffle_partitions

_STAGED, _REPLACED = "__staged", "__replaced"
# Metadata file that stores the table definition in each table's directory. Data readers ignore it.
_TABLE_METADATA_FILE = "_table.json"
# Table property that holds the ID of the load that built the table.
_LOAD_ID_PROPERTY = "starloom.load_id"
_NULL_PARTITION_VALUES = ("__HIVE_DEFAULT_PARTITION__", "null")


def to_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Warehouse:
    """A database and the directory that holds its managed tables. Use :meth:`open` to get an instance."""

    spark: SparkSession
    database: str
    location: str

    @classmethod
    def open(cls, spark: SparkSession, database: str, location: str) -> "Warehouse":
        """Open the database, creating it at ``location`` if it is not in the catalog."""
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(
                f"a database name takes only letters, digits and underscores, not {database!r}"
            )
        warehouse = cls(spark, database, files.qualified(spark, location))
        if not spark.catalog.databaseExists(database):
            warehouse._create_database()
        actual_location = unquote(spark.catalog.getDatabase(database).locationUri)
        if actual_location != warehouse.location:
            raise ValueError(
                f"database {database} is at {actual_location}, not at {warehouse.location}"
            )
        return warehouse

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch space."""
        return cls.open(
            spark, f"starloom_{uuid.uuid4().hex}", new_folder(spark, "warehouse")
        )

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"`{self.database}`.`{table}`"

    def table_names(self) -> list[str]:
        """Return the sorted names of the database's tables and views."""
        table_rows = self.spark.sql(f"SHOW TABLES IN `{self.database}`").collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def read(self, table: str) -> DataFrame:
        """Read a table as a DataFrame."""
        return self.spark.table(self.qualified(table))

    def exists(self, table: str) -> bool:
        """Return whether the database has a table or view with this name."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def create_table(
        self,
        table: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ) -> None:
        """Create a table if it does not exist. An existing table and its data are left unchanged.

        A bucketed table's bucket count is fixed at creation to the session's number of shuffle partitions.
        """
        if not self.exists(table):
            metadata = {
                "schema": schema.toNullable().jsonValue(),
                "partition_by": ", ".join(partition_by),
                "bucket_by": list(bucket_by),
                "buckets": get_shuffle_partitions(self.spark),
            }
            self._declare(table, **metadata)
            files.create_file(
                self.spark,
                f"{self.location}/{table}/{_TABLE_METADATA_FILE}",
                json.dumps(metadata),
            )

    def drop_table(self, table: str) -> None:
        """Drop a table if it exists. Dropping a managed table also deletes its files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")

    def stage(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to a staging table and return the staged rows. The target table is not modified."""
        self.drop_table(table + _STAGED)
        self.create_table(table + _STAGED, df.schema)
        df.write.insertInto(self.qualified(table + _STAGED))
        return self.read(table + _STAGED)

    def mark_staged(self, table: str, load_id: str) -> None:
        """Tag the staging table with the ID of the load that built it. The property persists after the swap."""
        property_sql = (
            f"{to_sql_literal(_LOAD_ID_PROPERTY)} = {to_sql_literal(load_id)}"
        )
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table + _STAGED)} SET TBLPROPERTIES ({property_sql})"
        )

    def built_by(self, table: str) -> str | None:
        """Return the load ID of the staging table if it exists, else of the target table. Return None if unset."""
        for name in (table + _STAGED, table):
            if self.exists(name):
                return dict(
                    self.spark.sql(
                        f"SHOW TBLPROPERTIES {self.qualified(name)}"
                    ).collect()
                ).get(_LOAD_ID_PROPERTY)
        return None

    def awaits_swap(self, table: str) -> bool:
        """Return whether the table has a pending or incomplete :meth:`swap_in`."""
        return self.exists(table + _STAGED) or self.exists(table + _REPLACED)

    def swap_in(self, table: str) -> None:
        """Replace a table with its staging table by renaming directories, without copying data.

        The old table is kept as a backup and dropped last, so a failure loses no data and a retry completes the swap.
        """
        if self.exists(table + _STAGED):
            if self.exists(table):
                self.drop_table(table + _REPLACED)
                self._rename(table, table + _REPLACED)
            self._rename(table + _STAGED, table)
        elif not self.exists(table + _REPLACED):
            raise LookupError(f"nothing is staged for {self.database}.{table}")
        self.drop_table(table + _REPLACED)

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite an entire table and return the stored rows.

        Unlike ``INSERT OVERWRITE``, which truncates the table first, this preserves the old data if the write fails.
        """
        self.stage(table, df)
        self.swap_in(table)
        return self.read(table)

    def overwrite_partitions(self, table: str, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``. Files in other partitions are left unchanged."""
        metadata = self._declaration(table)
        if metadata.get("bucket_by"):
            df = df.repartition(metadata["buckets"], *metadata["bucket_by"])
        align_to_schema(df, self.read(table).schema).write.insertInto(
            self.qualified(table), overwrite=True
        )
        self.spark.catalog.refreshTable(self.qualified(table))

    def partitions(
        self, table: str, **partition_spec: int | None
    ) -> list[dict[str, int | None]]:
        """List a table's integer partition values from the catalog, optionally filtered by ``partition_spec``."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.qualified(table)} {_partition_clause(partition_spec)}"
        ).collect()
        specs = (
            dict(segment.split("=") for segment in row.partition.split("/"))
            for row in partition_rows
        )
        return [
            {
                name: None if value in _NULL_PARTITION_VALUES else int(value)
                for name, value in spec.items()
            }
            for spec in specs
        ]

    def drop_partition(self, table: str, **partition_spec: int | None) -> None:
        """Drop a partition and its data, if it exists."""
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} DROP IF EXISTS {_partition_clause(partition_spec)}"
        )

    def _rename(self, table: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} RENAME TO {self.qualified(new_name)}"
        )

    def _declaration(self, table: str) -> dict:
        return json.loads(
            files.read_file(
                self.spark, f"{self.location}/{table}/{_TABLE_METADATA_FILE}"
            )
        )

    def _declare(
        self,
        table: str,
        schema: dict,
        partition_by: str | None,
        bucket_by: Sequence[str] = (),
        buckets: int = 0,
    ) -> None:
        options, layout = "compression 'snappy'", ""
        if partition_by:
            options = f"{options}, partitionOverwriteMode 'dynamic'"
            layout = f"PARTITIONED BY ({partition_by})"
        if bucket_keys := ", ".join(bucket_by):
            layout += f" CLUSTERED BY ({bucket_keys}) SORTED BY ({bucket_keys}) INTO {buckets} BUCKETS"
        columns_ddl = StructType.fromJson(schema).toDDL()
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} ({columns_ddl}) USING orc OPTIONS ({options}) {layout}"
        )

    def _create_database(self) -> None:
        """Create the database and re-register any tables that earlier applications created at its location.

        Without a metastore, the catalog is lost when an application exits but the files remain. Spark cannot create a
        managed table over existing files, so these tables are created elsewhere and then pointed at the files.
        """
        entries = files.list_names(self.spark, self.location)
        existing_tables = [
            name
            for name in entries
            if files.exists(
                self.spark, f"{self.location}/{name}/{_TABLE_METADATA_FILE}"
            )
        ]
        initial_location = (
            new_folder(self.spark, "catalog") if existing_tables else self.location
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {to_sql_literal(initial_location)}"
        )
        for table in existing_tables:
            self._attach(table)
        if existing_tables:
            self.spark.sql(
                f"ALTER DATABASE `{self.database}` SET LOCATION {to_sql_literal(self.location)}"
            )

    def _attach(self, table: str) -> None:
        table_dir = f"{self.location}/{table}"
        metadata = self._declaration(table)
        self._declare(table, **metadata)
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} SET LOCATION {to_sql_literal(table_dir)}"
        )
        if metadata["partition_by"]:
            self.spark.catalog.recoverPartitions(self.qualified(table))


def _partition_clause(partition_spec: dict[str, int | None]) -> str:
    spec_sql = ", ".join(
        f"{name} = {'null' if value is None else value}"
        for name, value in partition_spec.items()
    )
    return f"PARTITION ({spec_sql})" if spec_sql else ""
