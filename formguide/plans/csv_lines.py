"""Parse lines from the roster CSV archive into typed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from formguide.functions.numbers import TYPE_PATTERNS, nan_to_null, parse
from formguide.schemas import BIGINT, DATE, DOUBLE, MATCH_HISTORY, STRING, schema

_HEADER_PREFIX = "match_id,"
_FIELD_PATTERN = r'(?:"(?>[^"]+|"")*+"|[^",]*+)'


def _pattern_for_type(dtype: DataType) -> str:
    """Return a regex for a quoted or unquoted CSV field that is empty or holds a ``dtype`` value."""
    if not isinstance(dtype, NumericType):
        return _FIELD_PATTERN
    number_pattern = (
        f"(?:{TYPE_PATTERNS[dtype]}|NaN)?"
        if dtype == DOUBLE
        else f"(?:{TYPE_PATTERNS[dtype]})?"
    )
    return f'(?:"{number_pattern}"|{number_pattern})'


_VALID_STRUCTURE_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(MATCH_HISTORY) - 1}}}\z"
)
_VALID_KEY_PATTERN = rf"\A{_pattern_for_type(BIGINT)},"
_VALID_TYPES_PATTERN = (
    r"\A"
    + ",".join(_pattern_for_type(field.dataType) for field in MATCH_HISTORY)
    + r"\z"
)

_COLUMN_TYPES = {field.name: field.dataType for field in MATCH_HISTORY}
_DOUBLE_COLUMNS = [name for name, dtype in _COLUMN_TYPES.items() if dtype == DOUBLE]
# Read the date as a string because the CSV reader raises an error on some invalid dates.
_LINE_SCHEMA = schema(
    **_COLUMN_TYPES | {"match_date": STRING}, misfit=STRING
).simpleString()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding the match history columns and a ``reject_reason``.

    Empty lines and headers are dropped. Spark's CSV reader silently accepts stray quotes and malformed
    numbers, so line structure and number formats are also validated. Rejected lines get null values.
    """
    text, record = F.col("line_text"), F.col("_read")
    match_date = parse(record["match_date"], DATE)
    overflows = record["misfit"].isNotNull() | F.lit(float("inf")).isin(
        *(F.abs(record[c]) for c in _DOUBLE_COLUMNS)
    )
    reject_reason = (
        F.when(~text.rlike(_VALID_STRUCTURE_PATTERN), "bad_shape")
        .when(
            ~text.rlike(_VALID_KEY_PATTERN)
            | record["match_id"].isNull()
            | match_date.isNull(),
            "bad_key",
        )
        .when(~text.rlike(_VALID_TYPES_PATTERN) | overflows, "bad_number")
    )
    normalized_cols = {
        "match_date": F.to_date("match_date"),
        "team": F.when(F.isnull("reject_reason"), F.coalesce("team", F.lit(""))),
        **{name: nan_to_null(name) for name in _DOUBLE_COLUMNS},
    }
    return (
        lines.filter((text != "") & ~text.startswith(_HEADER_PREFIX))
        .withColumn(
            "_read",
            F.from_csv(
                text,
                _LINE_SCHEMA,
                {"escape": '"', "columnNameOfCorruptRecord": "misfit"},
            ),
        )
        .withColumn("reject_reason", reject_reason)
        # Unlike a plain condition, a generator blocks predicate pushdown, which would parse the line again.
        .withColumn(
            "_read", F.explode_outer(F.when(F.isnull("reject_reason"), F.array(record)))
        )
        .select(*lines.columns, "_read.*", "reject_reason")
        .withColumns(normalized_cols)
        .drop("misfit")
    )


def accepted(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid parsed lines in the match history schema."""
    return parsed_lines.filter(F.isnotnull("match_id")).select(*MATCH_HISTORY.names)


def compute_column_maxima(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the valid record count and the maximum of each of ``columns`` per archive file."""
    maxima = (
        parse_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count("match_id").alias("records"),
            *(F.max(name).alias(f"max_{name}") for name in columns),
        )
    )
    return (
        lines.select("file_name")
        .distinct()
        .join(maxima, "file_name", "left")
        .fillna({"records": 0})
    )
