"""Register versioned tables in the catalog without copying their files.

Each table gets an external table over all of its directories, including superseded ones, and a view
that selects the current ones by partition value. Each new version replaces the view.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.types import StructType

from voltrail.operators.relational import quoted
from voltrail.sources.catalog import (
    literal,
    qualified_name,
    register_table,
    register_view,
)
from voltrail.storage.files import NULL_PARTITION
from voltrail.storage.versioned import VersionedTable


def register_versioned_table(table: VersionedTable, database: str, name: str) -> str:
    """Register a view of the table's current version and return its qualified name.

    The view is refreshed after each commit through ``table``. Register it again after a commit by
    another process.
    """

    def refresh_view() -> None:
        query = build_folder_query(table, database, name, table.current().folders)
        register_view(table.data.spark, database, name, query)

    table.listeners[database, name] = refresh_view
    refresh_view()
    return qualified_name(database, name)


def build_folder_query(
    table: VersionedTable, database: str, name: str, folders: Collection[str]
) -> str:
    """Register the external table and return a query over ``folders``, ending in a WHERE clause."""
    day_partition = {table.day_column: "date"} if table.day_column else {}
    table.data.make_folder()
    external_table = register_table(
        table.data.spark,
        f"{database}_files",
        name,
        table.data.path,
        schema=table.row_schema,
        partitions={"write": "string", **day_partition},
    )
    columns = ", ".join(
        map(quoted, [*StructType.fromDDL(table.row_schema).names, *day_partition])
    )
    return f"SELECT {columns} FROM {external_table} WHERE {build_folder_predicate(table, folders)}"


def build_folder_predicate(table: VersionedTable, folders: Collection[str]) -> str:
    """Build a SQL predicate that restricts the external table to ``folders`` by partition pruning."""
    folder_expr = "'write=' || `write`"
    if table.day_column:
        day_expr = (
            f"coalesce(string({quoted(table.day_column)}), {literal(NULL_PARTITION)})"
        )
        folder_expr += f" || {literal(f'/{table.day_column}=')} || {day_expr}"
    return (
        f"({folder_expr}) IN ({', '.join(map(literal, folders))})"
        if folders
        else "false"
    )
