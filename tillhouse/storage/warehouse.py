"""A catalog schema whose tables are replaced in full without exposing partial writes."""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.text import string_literal
from tillhouse.storage import files
from tillhouse.storage.numbered_folders import VersionedFolders
from tillhouse.storage.scratch import materialize, create_scratch_folder, scratch_scope

# Hexadecimal keys make up most of the table data. Zstandard halves their size; Snappy cannot compress them at all.
COMPRESSION = "zstd"


def validate_identifier(name: str) -> str:
    """Return a schema or table name, raising `ValueError` if it is unsafe to interpolate into SQL."""
    if not (name.isascii() and name.isidentifier()):
        raise ValueError(
            f"{name!r} must consist of ASCII letters, digits and underscores, with no digit first."
        )
    return name


@dataclass(frozen=True)
class TableVersion:
    """A full table snapshot: its version number, location, schema, partitioning and publish metadata (`notes`)."""

    number: int
    folder: str
    columns: StructType
    partition_by: Sequence[str]
    notes: Mapping[str, Any]


class Warehouse:
    """A schema in Spark's catalog, created if absent, and the folder that holds its tables.

    A table is replaced by writing a new version alongside the old one and then pointing the catalog at it. Old
    versions are retained for in-flight queries. `location` defaults to the schema's own location.
    """

    def __init__(
        self, spark: SparkSession, schema: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.schema = validate_identifier(schema)
        location_clause = f"LOCATION {string_literal(location)}" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` {location_clause}")
        file_system, hadoop_path = files.locate(
            spark, location or spark.catalog.getDatabase(schema).locationUri
        )
        self.location: str = file_system.makeQualified(hadoop_path).toString()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse with its own schema. Its files last only as long as the session."""
        return cls(
            spark, f"trial_{uuid.uuid4().hex[:12]}", create_scratch_folder(spark)
        )

    def at(self, location: str) -> Warehouse:
        """Return a copy of this warehouse with the same schema and a different storage location."""
        other = copy.copy(self)
        other.location = location
        return other

    def qualified(self, name: str) -> str:
        """Return the quoted, schema-qualified name of a table or view."""
        return f"`{self.schema}`.`{validate_identifier(name)}`"

    def folder(self, name: str) -> str:
        """Return the root folder for all data stored under `name`.

        Dropping a managed table deletes the folder named after it. Table names cannot contain a dot, so the suffix
        protects this folder.
        """
        return f"{self.location}/{validate_identifier(name)}.files"

    def has(self, name: str) -> bool:
        """Return whether a table or view with this name exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        """Read the current rows of a table or view."""
        return self.spark.table(self.qualified(name))

    def _entry(self, name: str) -> dict[str, Any]:
        if not self.has(name):
            return {}
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.qualified(name)} AS JSON").first()[
                0
            ]
        )

    def is_view(self, name: str) -> bool:
        """Return whether a view with this name exists in the catalog."""
        return self._entry(name).get("type") == "VIEW"

    def shows(self, name: str, folder: str) -> bool:
        """Return whether `name` is a table whose location is `folder`."""
        location = self._entry(name).get("location", "")
        return urlparse(unquote(location))[1:] == urlparse(unquote(folder))[1:]

    def write_version(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Write the next version of a table without publishing it, and return its folder."""
        versions = VersionedFolders(self.spark, self.folder(name))
        writer = rows.write.option("compression", COMPRESSION).partitionBy(
            *partition_by
        )
        return versions.write(versions.next_number, writer.parquet)

    def swap_in(
        self,
        name: str,
        folder: str,
        columns: StructType,
        layout_clause: str = "",
        add_partitions: Callable[[str], None] | None = None,
    ) -> None:
        """Create an external staging table, call `add_partitions` on it if given, and rename it to `name`."""
        target_table = self.qualified(name)
        staging_table = self.qualified(f"{name}_{uuid.uuid4().hex[:8]}")
        ddl_session = self.spark
        if layout_clause and not add_partitions:
            # Discover partitions from the folder instead of the catalog, so they follow the table's location.
            ddl_session = self.spark.newSession()
            ddl_session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
        ddl_session.sql(
            f"CREATE TABLE {staging_table} ({columns.toNullable().toDDL()}) USING parquet {layout_clause} "
            f"LOCATION {string_literal(folder)}"
        )
        if add_partitions:
            add_partitions(staging_table)
        if table_type := self._entry(name).get("type"):
            self.spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {target_table}"
            )
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {target_table}")

    def register(
        self,
        name: str,
        folder: str,
        columns: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Register committed Parquet files as the external table `name`, replacing any existing table or view.

        Replacing an external Parquet table with the same schema and partitioning is a single catalog update, so
        readers never find the table missing.
        """
        metadata = self._entry(name)
        layout = (
            metadata.get("type"),
            metadata.get("provider"),
            metadata.get("partition_columns", []),
        )
        types = {field.name: field.dataType.simpleString() for field in columns}
        expected_dtypes = [
            (col, types[col])
            for col in (*(x for x in types if x not in partition_by), *partition_by)
        ]
        can_relocate = (
            layout == ("EXTERNAL", "parquet", list(partition_by))
            and "partition_provider" not in metadata
        )
        if can_relocate and self.table(name).dtypes == expected_dtypes:
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} SET LOCATION {string_literal(folder)}"
            )
        else:
            self.swap_in(
                name,
                folder,
                columns,
                f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else "",
            )

    def show(
        self,
        name: str,
        folder: str,
        columns: StructType,
        partition_by: Sequence[str] = (),
        **notes: Any,
    ) -> None:
        """Publish the files as the table's next version, logging it for recovery in case the catalog is lost."""
        record = {
            "folder": folder,
            "columns": columns.jsonValue(),
            "partition_by": partition_by,
            "notes": notes,
        }
        files.append_record(self.spark, self.folder(name), record)
        self.register(name, folder, columns, partition_by)

    def last_version(self, name: str) -> TableVersion | None:
        """Return the latest published version of a table, if any."""
        record = files.read_latest_record(self.spark, self.folder(name))
        return record and TableVersion(
            **record | {"columns": StructType.fromJson(record["columns"])}
        )

    def adopt(self, name: str, partition_by: Sequence[str] = ()) -> TableVersion:
        """Return a table's latest version, first importing its rows as a new version if it was replaced externally."""
        version = self.last_version(name)
        if (
            self.has(name)
            and not self.is_view(name)
            and not (version and self.shows(name, version.folder))
        ):
            self.replace_table(name, self.table(name), partition_by)
            version = self.last_version(name)
        if version is None:
            raise LookupError(f"{self.qualified(name)} has not been built.")
        return version

    def replace_table(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> DataFrame:
        """Replace a table in full, and return the stored rows."""
        self.show(
            name,
            self.write_version(name, rows, partition_by),
            rows.schema,
            partition_by,
            **notes,
        )
        return self.table(name).select(*rows.columns)

    def replace_tables(
        self, tables: Mapping[str, Sequence[str]], rows: DataFrame, routing_col: str
    ) -> list[DataFrame]:
        """Replace several tables, each with its own columns. `routing_col` holds each row's target table name.

        The rows are materialized once and filtered per table, because a write partitioned by `routing_col` would
        sort all rows in each task. No table is published until all have been written.
        """
        with scratch_scope(self.spark):
            staged_df = materialize(rows)
            table_dfs = {
                name: staged_df.filter(staged_df[routing_col] == name).select(*cols)
                for name, cols in tables.items()
            }
            folders = {
                name: self.write_version(name, df) for name, df in table_dfs.items()
            }
        for name, folder in folders.items():
            self.show(name, folder, table_dfs[name].schema)
        return [self.table(name) for name in tables]

    def publish_view(self, name: str, query: str) -> None:
        """Create or atomically update a view. An external table with the same name is dropped, keeping its files."""
        metadata = self._entry(name)
        if metadata.get("type") == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        if metadata.get("view_text") != query.strip():
            command = "ALTER" if metadata.get("type") == "VIEW" else "CREATE"
            self.spark.sql(f"{command} VIEW {self.qualified(name)} AS {query}")
