"""The JSON that pages embed as ``var MARKER = JSON.parse('...')``. It is read, never executed."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formguide.functions.numbers import parse

# By default, Spark's JSON parser rejects long strings and accepts non-standard syntax.
_UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **_UNLIMITED_STRING_OPTIONS,
}

# Matches a literal backslash: either an escaped one or one that does not start an escape sequence.
_LITERAL_BACKSLASH = r"""\\(?!x\p{XDigit}\p{XDigit}|u\p{XDigit}{4}|['"nrt])\\?"""


def find_last_script(scripts: Column, marker: str | Column) -> Column:
    """Return the last script that contains ``marker``, or null if there is none."""
    return F.try_element_at(
        F.filter(scripts, lambda script: script.contains(marker)), F.lit(-1)
    )


def extract_quoted_argument(script: Column) -> Column:
    """Return the text between a script's first (' and first '), or null if they are missing or out of order."""
    pattern = r"\A(?>[^(']+|\((?!')|'(?!\)))*+\('(?!\))((?>[^']+|'(?!\)))*+)'\)"
    return F.get(F.regexp_extract_all(script, F.lit(pattern), 1), 0)


def unescape(literal: Column) -> Column:
    r"""Decode one level of \xNN, \uNNNN, \\, \', \", \n, \r and \t escapes, leaving other text unchanged.

    The literal is rewritten as a JSON string and decoded by Spark's JSON parser. Literal
    backslashes are rewritten first so they are not mistaken for the start of an escape sequence.
    """
    text = F.regexp_replace(literal, _LITERAL_BACKSLASH, r"\\u005C")
    for search, replacement in ((r"\"", '"'), ('"', r"\""), (r"\x", r"\u00")):
        text = F.replace(text, F.lit(search), F.lit(replacement))
    lenient_options = {
        "allowSingleQuotes": "true",
        "allowUnquotedControlChars": "true",
        **_UNLIMITED_STRING_OPTIONS,
    }
    return F.get(
        F.from_json(
            F.concat(F.lit('["'), text, F.lit('"]')), "array<string>", lenient_options
        ),
        0,
    )


def extract_embedded_json(scripts: Column, marker: str | Column) -> Column:
    """Return the unescaped payload for ``marker`` from a page's scripts, or null if there is none."""
    return unescape(extract_quoted_argument(find_last_script(scripts, marker)))


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one valid JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is wrapped
    in an array with its checksum as a sentinel, which must parse as the second and last element.
    """
    checksum = F.xxhash64(text).cast("string")
    parsed_elements = elements(
        F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))
    )
    return F.slice(parsed_elements, 2, 2).eqNullSafe(F.array(checksum))


def is_object(valid_json: Column) -> Column:
    """Check whether a valid JSON value is an object."""
    return valid_json.rlike(r"\A\s*+\{")


def is_array(valid_json: Column) -> Column:
    """Check whether a valid JSON value is an array."""
    return valid_json.rlike(r"\A\s*+\[")


def fields(json_object: Column) -> Column:
    """Parse a JSON object into a string map, leaving nested values as JSON. Return null for other input.

    Reading scalars as strings accepts both quoted and unquoted numbers. Parsing one level at a time
    prevents a schema mismatch in one value from affecting its siblings.
    """
    return F.from_json(json_object, "map<string, string>", STRICT_JSON_OPTIONS)


def elements(json_array: Column) -> Column:
    """Parse a JSON array into a string array, leaving nested values as JSON. Return null for other input."""
    return F.from_json(json_array, "array<string>", STRICT_JSON_OPTIONS)


def extract_unknown_fields(record: Column, known_fields: Collection[str]) -> Column:
    """Return the map entries whose keys are not in ``known_fields``."""
    return F.map_filter(record, lambda key, _: ~key.isin(*known_fields))


def cast_fields(
    record: Column, source_fields: Mapping[str, str], schema: StructType
) -> dict[str, Column]:
    """Cast record fields to the types in ``schema``. ``source_fields`` maps column names to field names."""
    return {
        col_name: parse(record[field], schema[col_name].dataType)
        for col_name, field in source_fields.items()
    }
