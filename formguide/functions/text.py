"""HTML entity decoding and name normalization."""

import html
import json
import unicodedata
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from formguide.schemas import STRING

# Spark map lookups are linear scans, so put the short, more common names first.
_NAMED_ENTITIES = {
    name: html5[name] for name in sorted(html5, key=len) if name.endswith(";")
}
# Legacy entities also match without a semicolon, even as the prefix of a longer word.
_LEGACY_ENTITIES = {
    name: html5[name]
    for name in sorted(html5, key=len, reverse=True)
    if not name.endswith(";")
}
# HTML decoding maps some control codes to their Windows-1252 characters and drops most others.
_CONTROL_REPLACEMENTS = {
    str(code): read
    for code in range(0xA0)
    if (read := html.unescape(f"&#{code};")) != chr(code)
}


def _literal_map(entries: dict[str, str]) -> Column:
    """Build a map expression that the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(entries)), "map<string, string>")


def _decode_numeric_reference(code_point: Column) -> Column:
    """Decode a numeric character reference. A null ``code_point`` means the number overflowed."""
    is_invalid = (
        code_point.isNull()
        | (code_point > 0x10FFFF)
        | code_point.between(0xD800, 0xDFFF)
    )
    is_noncharacter = code_point.between(0xFDD0, 0xFDEF) | (
        code_point % 0x10000 >= 0xFFFE
    )
    character = F.decode(
        F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code_point), 8, "0"))),
        "UTF-32",
    )
    decoded = F.coalesce(
        _literal_map(_CONTROL_REPLACEMENTS)[code_point.cast("string")], character
    )
    return F.when(is_invalid, "\ufffd").when(is_noncharacter, "").otherwise(decoded)


def _decode_leading_reference(piece: Column) -> Column:
    """Decode the character reference at the start of ``piece``, if there is one."""

    def extract_match(pattern: str) -> Column:
        return F.regexp_extract(piece, pattern, 1)

    def replace_prefix(pattern: str, replacement: Column) -> Column:
        return F.when(
            piece.rlike(pattern),
            F.concat(replacement, F.regexp_replace(piece, pattern, "")),
        )

    decimal_pattern, hex_pattern = (
        r"\A&#([0-9]++);?",
        r"\A&#[xX]0*(\p{XDigit}{1,7})\p{XDigit}*+;?",
    )
    named_pattern = r"\A&([A-Za-z0-9]++;)"
    legacy_pattern = rf"\A&({'|'.join(_LEGACY_ENTITIES)})"
    return F.coalesce(
        replace_prefix(
            named_pattern, _literal_map(_NAMED_ENTITIES)[extract_match(named_pattern)]
        ),
        replace_prefix(
            decimal_pattern,
            _decode_numeric_reference(extract_match(decimal_pattern).try_cast("int")),
        ),
        replace_prefix(
            hex_pattern,
            _decode_numeric_reference(
                F.conv(extract_match(hex_pattern), 16, 10).try_cast("int")
            ),
        ),
        replace_prefix(
            legacy_pattern,
            _literal_map(_LEGACY_ENTITIES)[extract_match(legacy_pattern)],
        ),
        piece,
    )


def decode_entities(text: Column) -> Column:
    """Decode one level of named and numeric HTML entities using native Spark expressions."""
    return F.array_join(
        F.transform(F.split(text, "(?=&)"), _decode_leading_reference), ""
    )


def folded_name(name: Column) -> Column:
    """Normalize a name to Unicode NFC, lowercase it and trim whitespace. Accents are preserved.

    Spark has no built-in Unicode normalization, so this uses a Python UDF and is best applied after aggregation.
    """

    @F.arrow_udf(STRING)
    def normalize_names(names: pa.Array) -> pa.Array:
        normalized = (
            value and unicodedata.normalize("NFC", value).lower().strip(" \t\r\n")
            for value in names.to_pylist()
        )
        return pa.array(normalized, names.type)

    return normalize_names(name)
