"""Catalog views that expose the latest committed snapshot of stored tables to SQL.

View names are recorded in the table's directory, and each write updates those views to reference the
active files. No data is copied. Other applications can see the views if they share the session's metastore.
"""

import re

from formguide.sources import folders
from formguide.sources.tables import StoredTable


def register_view(table: StoredTable, view_name: str) -> None:
    """Register a view over a Parquet table as ``view_name`` (DATABASE.NAME). This is idempotent."""
    if not re.fullmatch(r"\w+\.\w+", view_name):
        raise ValueError(f"{view_name!r} is not of the form DATABASE.NAME")
    _create_or_update_view(table, view_name)
    if not folders.exists(
        table.spark, marker := f"{table.folder}/_views/{view_name}/_SUCCESS"
    ):
        folders.write_text(table.spark, marker, "")


def refresh_views(table: StoredTable) -> None:
    """Point the table's views at its current files, skipping any that are not in the session's catalog."""
    for view_name in folders.list_completed_subfolders(
        table.spark, f"{table.folder}/_views"
    ):
        if table.spark.catalog.tableExists(view_name):
            _create_or_update_view(table, view_name)


def _create_or_update_view(table: StoredTable, view_name: str) -> None:
    dtypes = {field.name: field.dataType.simpleString() for field in table.schema}

    def build_projection(columns: list[str]) -> str:
        exprs = {name: name if name in columns else "NULL" for name in dtypes}
        return ", ".join(
            f"CAST({exprs[name]} AS {dtype}) AS {name}"
            for name, dtype in dtypes.items()
        )

    key_condition = " AND ".join(
        f"stored.{name} <=> later.{name}" for name in table.key
    )
    selects = [f"SELECT {build_projection([])} WHERE false"]
    upsert_filters = []
    for commit in reversed(table.live_writes()):
        if not table.file_format.read(
            table.spark, commit.path, table.schema
        ).inputFiles():
            continue
        source = f"parquet.`{folders.qualify_path(table.spark, commit.path).replace('`', '``')}`"
        columns = table.spark.read.parquet(commit.path).columns
        conditions = [
            "_deleted IS NULL" if "_deleted" in columns else "true",
            *upsert_filters,
        ]
        selects.append(
            f"SELECT {build_projection(columns)} FROM {source} AS stored WHERE {' AND '.join(conditions)}"
        )
        if commit.kind == "upsert":
            upsert_filters.append(
                f"NOT EXISTS (SELECT 1 FROM {source} AS later WHERE {key_condition})"
            )
    command = "ALTER" if table.spark.catalog.tableExists(view_name) else "CREATE"
    table.spark.sql(f"{command} VIEW {view_name} AS {' UNION ALL '.join(selects)}")
