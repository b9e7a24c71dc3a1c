"""DuckDB reference SQL for the CSV archive queries."""

from formguide.queries.pages_sql import EXTRACT_MATCH_ROSTERS, total
from formguide.schemas import MATCH_HISTORY

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_COLUMN_TYPES = {field.name: field.dataType.simpleString() for field in MATCH_HISTORY}
_TYPE_PATTERNS = {
    "string": "(?s).*",
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "date": r"\d{4}-\d\d-\d\d",
}
_CAST_EXPRESSIONS = ",\n".join(
    f"CASE WHEN regexp_full_match(fields[{index}], '{_TYPE_PATTERNS[data_type]}') THEN TRY_CAST(fields[{index}] AS {data_type}) END {name}"
    for index, (name, data_type) in enumerate(_COLUMN_TYPES.items(), 1)
)
_PARSE_ERROR_CONDITION = " OR ".join(
    (
        f"(fields[{index}] <> 'NaN' AND isfinite({name}) IS NOT TRUE)"
        if data_type == "double"
        else f"(fields[{index}] IS NOT NULL AND {name} IS NULL)"
    )
    for index, (name, data_type) in enumerate(_COLUMN_TYPES.items(), 1)
)

IMPORT_MATCH_CSV = f"""
WITH split AS (
    SELECT line_id, regexp_full_match(line_text, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{16}}') AS well_formed,
           list_transform(regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1), lambda field:
               nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')) AS fields
    FROM match_csv WHERE line_text <> '' AND NOT starts_with(line_text, 'match_id,')
), checked AS (
    SELECT * REPLACE (coalesce(team, '') AS team),
           CASE WHEN NOT well_formed THEN 'bad_shape'
                WHEN match_id IS NULL OR match_date IS NULL THEN 'bad_key'
                WHEN {_PARSE_ERROR_CONDITION} THEN 'bad_number' END AS reject_reason
    FROM (SELECT *, {_CAST_EXPRESSIONS} FROM split)
)
SELECT line_id, {", ".join(f"if(reject_reason IS NULL, {name}, NULL) AS {name}" for name in _COLUMN_TYPES)}, reject_reason
FROM checked
"""

MATCH_CSV_COLUMN_MAX = f"""
SELECT file_name, count(match_id) AS records, max(match_id) AS max_match_id, max(match_date) AS max_match_date,
       max(goals) AS max_goals, max(xg) AS max_xg
FROM match_csv LEFT JOIN ({IMPORT_MATCH_CSV}) USING (line_id)
GROUP BY file_name
"""

APPEND_MATCH_CSV = f"""
WITH archived AS (SELECT *, false AS appended FROM ({IMPORT_MATCH_CSV}) WHERE reject_reason IS NULL),
added AS (SELECT *, true AS appended FROM ({EXTRACT_MATCH_ROSTERS}) ANTI JOIN archived USING (match_id))
SELECT match_id, team, count(*) AS records, appended, {total("goals")} AS goals, {total("xg")} AS xg
FROM (FROM archived UNION ALL BY NAME FROM added)
GROUP BY match_id, team, appended
"""
