"""Schema inference that promotes undeclared payload fields to typed columns.

The site adds fields without notice. Extraction stores them as strings in the ``extra`` map. One pass
over all rows discovers the fields and the narrowest type that fits every value of each, and a
projection then expands the map into columns. Only one row per field is shuffled or collected.
"""

import re
from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from formguide.functions import payloads
from formguide.functions.numbers import JSON_NUMBER, parse
from formguide.plans.league_pages import PRESSING_FIELDS
from formguide.schemas import BIGINT, DOUBLE, STRING

# Exceeding this limit suggests that the keys are data, such as ids, rather than schema fields.
MAX_FIELDS = 5000

# Candidate field types, narrowest first, mapped to their value columns in long format.
_VALUE_COLUMNS = {BIGINT: "integer_value", DOUBLE: "number_value", STRING: "text_value"}


def with_typed_fields(
    df: DataFrame, nested: Sequence[str] = (), earlier: StructType = StructType()
) -> DataFrame:
    """Replace the ``extra`` map with one typed column per field, null where a row lacks the field.

    A field is BIGINT if all its values, quoted or not, are JSON integers in range, DOUBLE if all
    are finite JSON numbers, and STRING otherwise. Fields listed in ``nested`` are flattened into
    one field per member, named PARENT_MEMBER.

    Column names are case-insensitive but field names are not, so name collisions get a numeric suffix and
    the column metadata records the original ``field``. Fields in the ``earlier`` schema keep their column names.
    """
    names_by_path = {
        tuple(column.metadata["source"]): column.name
        for column in get_added_columns(earlier)
    }
    used_names = {name.lower() for name in (*df.columns, *names_by_path.values())}
    columns = []
    for *path, type_index in _infer_field_types(df, nested):
        field = "_".join(path)
        data_type = list(_VALUE_COLUMNS)[type_index]
        name = names_by_path.get(tuple(path)) or _unique_column_name(field, used_names)
        used_names.add(name.lower())
        text = _extract_members(*path[:-1])[path[-1]]
        columns.append(
            text.cast(data_type).alias(name, metadata={"field": field, "source": path})
        )
    return df.select("*", *columns).drop("extra")


def nested_fields(table_name: str) -> Sequence[str]:
    """Return the nested fields to flatten for a history table."""
    return PRESSING_FIELDS if table_name == "table_history" else ()


def get_added_columns(schema: StructType) -> list[StructField]:
    """Return the columns added by :func:`with_typed_fields`."""
    return [column for column in schema if "field" in column.metadata]


def unpivot_added_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the added columns to rows of ``keys``, ``field``, ``column_type`` and value, dropping nulls."""
    value_ddl = ", ".join(
        f"{name}: {data_type.simpleString()}"
        for data_type, name in _VALUE_COLUMNS.items()
    )
    structs = (
        F.struct(
            F.lit(column.metadata["field"]),
            F.lit(column.dataType.simpleString()),
            *(
                F.col(column.name) if data_type == column.dataType else F.lit(None)
                for data_type in _VALUE_COLUMNS
            ),
        ).cast(f"struct<field: string, column_type: string, {value_ddl}>")
        for column in get_added_columns(df.schema)
    )
    structs = F.array(*structs).cast(
        f"array<struct<field: string, column_type: string, {value_ddl}>>"
    )
    has_value = " OR ".join(f"{name} IS NOT NULL" for name in _VALUE_COLUMNS.values())
    return df.select(*keys, F.inline(structs)).filter(has_value)


def _extract_members(*parents: str) -> Column:
    members = F.col("extra")
    for parent in parents:
        members = payloads.fields(members[parent])
    return members


def _infer_field_types(df: DataFrame, nested: Sequence[str]) -> list[tuple]:
    """Return sorted ``(*path, type_index)`` tuples, one per field; the index refers to ``_VALUE_COLUMNS``."""

    def extract_entries(members: Column, *parents: str) -> Column:
        def with_path(entry: Column) -> Column:
            return F.struct(
                F.array(*map(F.lit, parents), entry["key"]).alias("source"),
                entry["value"].alias("text"),
            )

        return F.coalesce(F.transform(F.map_entries(members), with_path), F.array())

    top_level = extract_entries(
        payloads.extract_unknown_fields(_extract_members(), nested)
    )
    values = df.select(
        F.inline(
            F.concat(
                top_level,
                *(
                    extract_entries(_extract_members(parent), parent)
                    for parent in nested
                ),
            )
        )
    )
    text = F.col("text")
    type_checks = (
        text.isNull() | text.rlike(JSON_NUMBER) & parse(text, data_type).isNotNull()
        for data_type in (BIGINT, DOUBLE)
    )
    type_index = F.coalesce(
        *(F.when(check, index) for index, check in enumerate(type_checks)), F.lit(2)
    )
    field_types = values.groupBy("source").agg(F.max(type_index)).head(MAX_FIELDS + 1)
    if len(field_types) > MAX_FIELDS:
        raise ValueError(
            f"the payloads have over {MAX_FIELDS} undeclared fields, too many to be columns"
        )
    return [(*path, type_index) for path, type_index in sorted(field_types)]


def _unique_column_name(field: str, used_names: set[str]) -> str:
    base_name = re.sub(r"\W", "_", field, flags=re.ASCII) or "_"
    return next(
        name
        for name in chain([base_name], (f"{base_name}_{n}" for n in count(2)))
        if name.lower() not in used_names
    )
