"""DuckDB SQL for the queries on fetched pages."""

from formguide.plans.league_pages import (
    HISTORY_FIELDS,
    PLAYER_FIELDS,
    PRESSING_FIELDS,
    PRESSING_PARTS,
)
from formguide.plans.match_pages import ENTRY_FIELDS
from formguide.schemas import MATCH_HISTORY
from formguide.site import BASE_URL, LEAGUES, SEASONS

KEYED_PAGES = """
SELECT url, html, fetched_at,
       CASE WHEN regexp_matches(path, '/match/[0-9]{1,18}$') THEN 'match'
            WHEN regexp_matches(path, '/league/[^/]+/[0-9]{4}$') THEN 'league'
            WHEN ends_with(path, '/sitemap.xml') THEN 'sitemap'
            ELSE 'other' END AS kind,
       CASE WHEN kind = 'match' THEN split_part(path, '/', -1)::BIGINT END AS match_id,
       CASE WHEN kind = 'league' THEN split_part(path, '/', -2) END AS league,
       CASE WHEN kind = 'league' THEN split_part(path, '/', -1) END AS season
FROM (SELECT *, split_part(url, '?', 1) AS path FROM raw_pages)
"""

ORDER_BY_LATEST = "ORDER BY fetched_at DESC, html DESC NULLS LAST"
LEAGUE_SEASON_FILTER = f"league IN {LEAGUES} AND season IN {SEASONS}"

_LATEST_PER_URL = f"FROM ({KEYED_PAGES}) QUALIFY row_number() OVER (PARTITION BY url {ORDER_BY_LATEST}) = 1"
_LATEST_PER_MATCH = f"""
FROM ({KEYED_PAGES}) WHERE kind = 'match' QUALIFY row_number() OVER (PARTITION BY match_id {ORDER_BY_LATEST}) = 1
"""


def total(column: str) -> str:
    """Return SQL that sums a double column, ignoring nulls and NaN and defaulting to 0."""
    return f"coalesce(sum({column}) FILTER (NOT isnan({column})), 0)"


def with_payload(pages_sql: str, marker: str, alias: str = "payload") -> str:
    """Return SQL that adds each page's decoded payload as ``alias``, plus its JSON type if it is valid JSON."""
    return rf"""
    WITH scripted AS (
        SELECT *, list_filter(regexp_extract_all(html, '(?is)<script(?:\s[^>]*)?>(.*?)</script\s*>', 1),
                              lambda text: contains(text, {marker}))[-1] AS script
        FROM ({pages_sql})
    ), delimited AS (
        SELECT *, strpos(script, '(''') AS opening, strpos(script, ''')') AS closing FROM scripted
    ), tokenised AS (
        SELECT * EXCLUDE (script, opening, closing),
               CASE WHEN opening > 0 AND closing >= opening + 2
                    THEN regexp_extract_all(script[opening + 2 : closing - 1],
                                            '\\x[[:xdigit:]]{{2}}|\\u[[:xdigit:]]{{4}}|\\[\\''"nrt]|\\|[^\\]+')
               END AS tokens
        FROM delimited
    ), decoded AS MATERIALIZED (
        SELECT * EXCLUDE (tokens), array_to_string(list_transform(tokens, lambda token:
                   CASE WHEN token[1] <> '\' OR token = '\' THEN token
                        WHEN token[2] IN ('x', 'u') THEN chr(('0x' || token[3:])::INT)
                        WHEN token[2] = 'n' THEN chr(10)
                        WHEN token[2] = 'r' THEN chr(13)
                        WHEN token[2] = 't' THEN chr(9)
                        ELSE token[2] END), '') AS {alias}
        FROM tokenised
    )
    SELECT *, CASE WHEN json_valid({alias}) THEN json_type({alias}) END AS {alias}_type FROM decoded
    """


def _extract_element_text(pattern: str, match_index: int) -> str:
    """Return SQL that extracts the text of one ``pattern`` match. Only the HTML entities the site uses are decoded."""
    text_expr = f"regexp_replace(regexp_extract_all(html, '(?is){pattern}', 1)[{match_index}], '<[^>]*>', '', 'g')"
    for entity, character in (
        ("&#x27;", "''"),
        ("&quot;", '"'),
        ("&lt;", "<"),
        ("&gt;", ">"),
        ("&amp;", "&"),
    ):
        text_expr = f"replace({text_expr}, '{entity}', '{character}')"
    return text_expr


def _extract_label_text(target_id: str) -> str:
    return _extract_element_text(
        rf"""<label[^>]*\sfor=["'']?{target_id}(?:["''\s][^>]*)?>(.*?)</label>""", -1
    )


def _with_header(pages_sql: str) -> str:
    return rf"""
    SELECT *, try_strptime(regexp_extract(title, '^[^()]*\(([A-Za-z]+ +\d\d? +\d{{4}})\)', 1), '%B %d %Y')::DATE
              AS match_date
    FROM (SELECT *, {_extract_element_text("<title[^>]*>(.*?)</title>", 1)} AS title,
                    coalesce({_extract_label_text("team-home")}, '') AS home_team,
                    coalesce({_extract_label_text("team-away")}, '') AS away_team
          FROM ({pages_sql}))
    """


def with_reject_reason(pages_sql: str) -> str:
    """Return SQL that adds the header, payload and rejection ``reason`` (null if valid) to each match page."""
    return f"""
    SELECT *, CASE WHEN payload IS NULL THEN 'no_payload'
                   WHEN payload_type IS NULL THEN 'bad_json'
                   WHEN json_type(payload, '$.h') IS DISTINCT FROM 'OBJECT'
                     OR json_type(payload, '$.a') IS DISTINCT FROM 'OBJECT'
                     OR NOT list_has_all(['OBJECT'], json_type(payload, '$.h.*') || json_type(payload, '$.a.*'))
                   THEN 'bad_rosters'
                   WHEN match_date IS NULL THEN 'bad_date' END AS reason
    FROM ({with_payload(_with_header(pages_sql), "'rostersData'")})
    """


def _extract_integer(json_column: str, path: str, sql_type: str = "INT") -> str:
    return f"TRY_CAST(regexp_extract({json_column} ->> '$.{path}', '^[+-]?[0-9]+$') AS {sql_type})"


def _extract_finite_double(json_column: str, path: str) -> str:
    value_expr = f"TRY_CAST({json_column} ->> '$.{path}' AS DOUBLE)"
    return f"CASE WHEN isfinite({value_expr}) THEN {value_expr} END"


def roster_rows(validated_pages_sql: str, extra_columns: str = "") -> str:
    """Return SQL that extracts match history rows from the pages accepted by ``with_reject_reason``.

    ``extra_columns`` is appended to the select list and may reference the roster ``entry``.
    """
    return f"""
    WITH accepted AS MATERIALIZED (FROM ({validated_pages_sql}) WHERE reason IS NULL)
    SELECT match_id, match_date, team, entry ->> 'h_a' AS h_a,
           {_extract_integer("entry", "id", "BIGINT")} AS roster_id, {_extract_integer("entry", "player_id", "BIGINT")} AS player_id,
           entry ->> 'player' AS player, {_extract_integer("entry", "time")} AS minutes_played,
           {_extract_finite_double("entry", "own_goals")} AS own_goals, {_extract_finite_double("entry", "goals")} AS goals,
           {_extract_finite_double("entry", "shots")} AS shots, {_extract_finite_double("entry", "xG")} AS xg,
           {_extract_finite_double("entry", "key_passes")} AS key_passes, {_extract_finite_double("entry", "assists")} AS assists,
           {_extract_finite_double("entry", "xA")} AS xa, {_extract_finite_double("entry", "xGChain")} AS xg_chain,
           {_extract_finite_double("entry", "xGBuildup")} AS xg_buildup, {extra_columns}
    FROM (SELECT match_id, match_date, home_team AS team, unnest(payload -> '$.h.*') AS entry FROM accepted
          UNION ALL
          SELECT match_id, match_date, away_team, unnest(payload -> '$.a.*') FROM accepted)
    """


def history_rows(pages_sql: str, extra_columns: str = "") -> str:
    """Return SQL that extracts league history rows from the teams payloads decoded by ``with_payload``.

    Each row includes the url and fetched_at of its source page.
    """
    return f"""
    WITH good AS MATERIALIZED (FROM ({pages_sql}) WHERE payload_type = 'OBJECT'),
    clubs AS (SELECT url, fetched_at, league, season, unnest(payload -> '$.*') AS club FROM good),
    games AS (
        SELECT url, fetched_at, {_extract_integer("club", "id", "BIGINT")} AS team_id, club ->> 'title' AS team,
               league, season, unnest(club -> '$.history[*]') AS game
        FROM clubs
    )
    SELECT * EXCLUDE (game), try_strptime(game ->> 'date', '%Y-%m-%d %H:%M:%S') AS kickoff, game ->> 'h_a' AS h_a,
           {_extract_integer("game", "wins")} AS wins, {_extract_integer("game", "draws")} AS draws, {_extract_integer("game", "loses")} AS loses,
           {_extract_integer("game", "scored")} AS scored, {_extract_integer("game", "missed")} AS missed,
           {_extract_finite_double("game", "xG")} AS xg, {_extract_finite_double("game", "xGA")} AS xga,
           {_extract_integer("game", "ppda.att", "BIGINT")} AS ppda_att, {_extract_integer("game", "ppda.def", "BIGINT")} AS ppda_def,
           {_extract_integer("game", "ppda_allowed.att", "BIGINT")} AS ppda_allowed_att,
           {_extract_integer("game", "ppda_allowed.def", "BIGINT")} AS ppda_allowed_def, {extra_columns}
    FROM games
    """


def listings(pages_sql: str, extra_columns: str = "") -> str:
    """Return SQL that selects match_id, fetched_at and ``extra_columns`` for each match URL in the sitemap pages."""
    return rf"""
    SELECT TRY_CAST(regexp_extract(split_part(trim(location, E' \t\r\n'), '?', 1), '/match/(\d{{1,18}})$', 1)
                    AS BIGINT) AS match_id, fetched_at, {extra_columns}
    FROM (SELECT unnest(regexp_extract_all(html, '(?s)<!--.*?-->|<loc>([^<]*)</loc>', 1)) AS location, fetched_at, url
          FROM ({pages_sql}) WHERE kind = 'sitemap')
    WHERE match_id IS NOT NULL
    """


def crawl_report_sql(keyed_pages_sql: str) -> str:
    """Return SQL that reports each URL's latest fetch and its history row counts after the ingest."""
    latest_sql = f"FROM ({keyed_pages_sql}) QUALIFY row_number() OVER (PARTITION BY url {ORDER_BY_LATEST}) = 1"

    def build_count_expr(page_kind: str, table: str, join_keys: str) -> str:
        condition = " AND ".join(
            f"counted.{key} = page.{key}" for key in join_keys.split()
        )
        return f"CASE WHEN kind = '{page_kind}' THEN (SELECT count(*) FROM {table} AS counted WHERE {condition}) END"

    return f"""
    WITH listed AS MATERIALIZED ({listings(latest_sql, "url")}), rosters AS MATERIALIZED ({MATCH_HISTORY_AFTER_INGEST}),
         teams AS MATERIALIZED ({TABLE_HISTORY_AFTER_INGEST}), players AS MATERIALIZED ({PLAYER_HISTORY_AFTER_INGEST})
    SELECT url, kind, copies, fetched_at, md5(html) AS html_md5, {build_count_expr("sitemap", "listed", "url")} AS listings,
           {build_count_expr("match", "rosters", "match_id")} AS roster_rows,
           {build_count_expr("league", "teams", "league season")} AS team_rows,
           {build_count_expr("league", "players", "league season")} AS player_rows
    FROM ({latest_sql}) AS page JOIN (SELECT url, count(*) AS copies FROM ({keyed_pages_sql}) GROUP BY url) USING (url)
    """


LATEST_PAGES = f"""
SELECT url, kind, match_id, league, season, fetched_at, length(html)::INT AS html_length, copies
FROM ({_LATEST_PER_URL}) JOIN (SELECT url, count(*) AS copies FROM raw_pages GROUP BY url) USING (url)
"""

_EXPECTED_PAYLOADS = f"""
SELECT url, html, unnest(if(kind = 'match', ['rostersData'], ['teamsData', 'playersData'])) AS marker
FROM ({_LATEST_PER_URL}) WHERE kind IN ('match', 'league')
"""

PAGE_PAYLOADS = f"""
SELECT url, marker,
       CASE WHEN payload IS NULL THEN 'no_payload' WHEN payload_type IS NULL THEN 'bad_json' ELSE 'ok' END AS status,
       payload
FROM ({with_payload(_EXPECTED_PAYLOADS, "marker")})
"""

PAYLOAD_FIELD_CENSUS = rf"""
WITH readable AS MATERIALIZED (FROM ({PAGE_PAYLOADS}) WHERE status = 'ok'),
records AS (
    FROM (SELECT marker, unnest(CASE marker WHEN 'teamsData' THEN payload -> '$.*.history[*]'
                                            WHEN 'playersData' THEN payload -> '$[*]'
                                            ELSE (payload -> '$.h.*') || (payload -> '$.a.*') END) AS record
          FROM readable)
    WHERE json_type(record) = 'OBJECT'
), members AS (
    SELECT marker, unnest(json_keys(record)) AS field, unnest(record ->> '$.*') AS text FROM records
)
SELECT marker, field, count(*) AS present, any_value(n) - count(*) AS absent,
       count(*) FILTER (text IS NULL) AS null_values,
       count(*) FILTER (regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')) AS numeric_values
FROM members JOIN (SELECT marker, count(*) AS n FROM records GROUP BY marker) USING (marker)
GROUP BY marker, field
"""

MATCH_HEADERS = f"SELECT match_id, title, home_team, away_team, match_date FROM ({_with_header(_LATEST_PER_MATCH)})"

_VALIDATED_MATCH_PAGES = with_reject_reason(_LATEST_PER_MATCH)

MATCH_PAGE_REJECTS = f"SELECT match_id, fetched_at, reason FROM ({_VALIDATED_MATCH_PAGES}) WHERE reason IS NOT NULL"

EXTRACT_MATCH_ROSTERS = roster_rows(_VALIDATED_MATCH_PAGES)

SITEMAP_MATCH_IDS = f"SELECT match_id, count(*) AS listings FROM ({listings(_LATEST_PER_URL)}) GROUP BY match_id"

_MISSING_MATCH_IDS = f"SELECT match_id FROM ({SITEMAP_MATCH_IDS}) ANTI JOIN match_history USING (match_id)"

LOAD_NEW_MATCHES = (
    f"SELECT * FROM ({EXTRACT_MATCH_ROSTERS}) WHERE match_id IN ({_MISSING_MATCH_IDS})"
)

MISSING_MATCH_URLS = f"""
SELECT match_id, '{BASE_URL}/match/' || match_id AS url,
       count(DISTINCT fetched_at) AS attempts, max(fetched_at) AS last_attempt
FROM ({_MISSING_MATCH_IDS}) LEFT JOIN ({KEYED_PAGES}) USING (match_id)
GROUP BY match_id
"""

INGEST_COMPLETENESS = f"""
WITH sightings AS (
    SELECT match_id, true AS listed FROM ({SITEMAP_MATCH_IDS})
    UNION ALL BY NAME SELECT match_id, true AS stored FROM match_history
    UNION ALL BY NAME SELECT match_id, if(reason IS NULL, 'accepted', 'rejected') AS page FROM ({_VALIDATED_MATCH_PAGES})
), matches AS (
    SELECT match_id, count(listed) > 0 AS listed, count(stored) > 0 AS stored, coalesce(max(page), 'none') AS page
    FROM sightings GROUP BY match_id
)
SELECT listed, stored, page, count(*) AS matches, min(match_id) AS min_match_id, max(match_id) AS max_match_id
FROM matches GROUP BY ALL
"""

_LATEST_LEAGUE_PAGES = f"FROM ({_LATEST_PER_URL}) WHERE {LEAGUE_SEASON_FILTER}"

REFRESH_TABLE_HISTORY = f"""
SELECT * EXCLUDE (url, fetched_at) FROM ({history_rows(with_payload(_LATEST_LEAGUE_PAGES, "'teamsData'"))})
"""

_PLAYER_RECORDS = f"""
WITH good AS MATERIALIZED (FROM ({with_payload(_LATEST_LEAGUE_PAGES, "'playersData'")}) WHERE payload_type = 'ARRAY')
SELECT league, season, unnest(payload -> '$[*]') AS record FROM good
"""

REFRESH_PLAYER_HISTORY = f"""
SELECT {_extract_integer("record", "id", "BIGINT")} AS player_id, record ->> 'player_name' AS player,
       record ->> 'team_title' AS team, league, season,
       {_extract_integer("record", "games")} AS games, {_extract_integer("record", "time")} AS minutes_played,
       {_extract_integer("record", "goals")} AS goals, {_extract_integer("record", "assists")} AS assists,
       {_extract_integer("record", "shots")} AS shots, {_extract_finite_double("record", "xG")} AS xg, {_extract_finite_double("record", "xA")} AS xa
FROM ({_PLAYER_RECORDS})
"""

STORE_ALL_PAYLOAD_FIELDS = rf"""
WITH elements AS MATERIALIZED ({history_rows(with_payload(_LATEST_LEAGUE_PAGES, "'teamsData'"), "game")}),
records AS (
    SELECT 'table_history' AS table_name, season, team_id, kickoff, game AS record, '' AS prefix,
           {[*HISTORY_FIELDS.values(), *PRESSING_FIELDS]} AS declared FROM elements
    UNION ALL
    SELECT 'table_history', season, team_id, kickoff, game -> parent, parent || '_', {list(PRESSING_PARTS)}
    FROM (SELECT *, unnest({list(PRESSING_FIELDS)}) AS parent FROM elements)
    UNION ALL BY NAME
    SELECT 'player_history' AS table_name, season, {_extract_integer("record", "id", "BIGINT")} AS player_id, record,
           {list(PLAYER_FIELDS.values())} AS declared FROM ({_PLAYER_RECORDS})
    UNION ALL BY NAME
    SELECT 'match_history' AS table_name, match_id, player_id, entry AS record,
           {list(ENTRY_FIELDS.values())} AS declared FROM ({roster_rows(_VALIDATED_MATCH_PAGES, "entry")})
), members AS (
    SELECT *, regexp_full_match(text, '-?(0|[1-9]\d*)') AND TRY_CAST(text AS BIGINT) IS NOT NULL AS whole,
           regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
           AND isfinite(TRY_CAST(text AS DOUBLE)) IS TRUE AS finite
    FROM (SELECT *, unnest(json_keys(record)) AS name, unnest(record ->> '$.*') AS text FROM records)
    WHERE text IS NOT NULL AND NOT list_contains(declared, name)
)
SELECT table_name, season, team_id, kickoff, match_id, player_id, concat(prefix, name) AS field,
       CASE WHEN bool_and(whole) OVER own THEN 'bigint' WHEN bool_and(finite) OVER own THEN 'double'
            ELSE 'string' END AS column_type,
       CASE WHEN column_type = 'bigint' THEN TRY_CAST(text AS BIGINT) END AS integer_value,
       CASE WHEN column_type = 'double' THEN TRY_CAST(text AS DOUBLE) END AS number_value,
       CASE WHEN column_type = 'string' THEN text END AS text_value
FROM members WINDOW own AS (PARTITION BY table_name, prefix, name)
"""

_WITH_TEAMS_PAYLOAD = with_payload(
    f"FROM ({KEYED_PAGES}) WHERE {LEAGUE_SEASON_FILTER}", "'teamsData'", "teams"
)

LEAGUE_PAGE_COVERAGE = f"""
WITH copies AS (
    SELECT league, season, url, fetched_at, row_number() OVER (PARTITION BY url {ORDER_BY_LATEST}) = 1 AS newest,
           teams_type IS DISTINCT FROM 'OBJECT' AS no_teams, players_type IS DISTINCT FROM 'ARRAY' AS no_players
    FROM ({with_payload(_WITH_TEAMS_PAYLOAD, "'playersData'", "players")})
), expected AS (
    SELECT league, unnest({list(SEASONS)}) AS season FROM (SELECT unnest({list(LEAGUES)}) AS league)
)
SELECT league, season, count(DISTINCT url) AS pages, count(url) AS fetches,
       count(*) FILTER (newest AND no_teams) AS bad_teams, count(*) FILTER (newest AND no_players) AS bad_players,
       count(*) FILTER (no_teams OR no_players) AS failed_fetches, max(fetched_at) AS last_fetched_at,
       CASE WHEN pages = 0 THEN 'missing' WHEN bad_teams + bad_players > 0 THEN 'bad' ELSE 'ok' END AS status
FROM expected LEFT JOIN copies USING (league, season)
GROUP BY league, season
"""

# Whether the weekly ingest completes the league history refresh and the player history refresh.
_INGEST_PROGRESS = f"""
SELECT bool_and(pages > 0 AND bad_teams = 0) AS teams_done, bool_and(status = 'ok') AS players_done
FROM ({LEAGUE_PAGE_COVERAGE})
"""

WEEKLY_INGEST = f"""
WITH progress AS MATERIALIZED ({_INGEST_PROGRESS}),
steps(table_name, done, rows_before, found) AS (
    SELECT 'table_history', teams_done,
           (SELECT count(*) FROM table_history), (SELECT count(*) FROM ({REFRESH_TABLE_HISTORY})) FROM progress
    UNION ALL
    SELECT 'player_history', players_done,
           (SELECT count(*) FROM player_history), (SELECT count(*) FROM ({REFRESH_PLAYER_HISTORY})) FROM progress
    UNION ALL
    SELECT 'match_history', players_done,
           (SELECT count(*) FROM match_history), (SELECT count(*) FROM ({LOAD_NEW_MATCHES})) FROM progress
)
SELECT table_name,
       CASE WHEN NOT done THEN 'stopped' WHEN table_name <> 'match_history' THEN 'replaced'
            WHEN found > 0 THEN 'appended' ELSE 'unchanged' END AS action,
       rows_before, if(done, found, 0) AS rows_written,
       rows_written + if(action = 'replaced', 0, rows_before) AS rows_after
FROM steps
"""

TABLE_HISTORY_AFTER_INGEST = f"""
WITH progress AS MATERIALIZED ({_INGEST_PROGRESS})
FROM ({REFRESH_TABLE_HISTORY}) WHERE (SELECT teams_done FROM progress)
UNION ALL FROM table_history WHERE NOT (SELECT teams_done FROM progress)
"""

PLAYER_HISTORY_AFTER_INGEST = f"""
WITH progress AS MATERIALIZED ({_INGEST_PROGRESS})
FROM ({REFRESH_PLAYER_HISTORY}) WHERE (SELECT players_done FROM progress)
UNION ALL FROM player_history WHERE NOT (SELECT players_done FROM progress)
"""

MATCH_HISTORY_AFTER_INGEST = f"""
FROM match_history UNION ALL FROM ({LOAD_NEW_MATCHES}) WHERE (SELECT players_done FROM ({_INGEST_PROGRESS}))
"""

TABLE_HISTORY_CHANGES = f"""
WITH versions AS (
    SELECT *, (team, wins, draws, loses, ppda_att, ppda_def, ppda_allowed_att, ppda_allowed_def) AS content
    FROM (SELECT *, false AS is_new FROM table_history UNION ALL SELECT *, true FROM ({REFRESH_TABLE_HISTORY}))
), differing AS (
    SELECT league, season, team_id, kickoff,
           count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
    FROM versions GROUP BY ALL
    HAVING list_sort(list(DISTINCT content) FILTER (is_new))
           IS DISTINCT FROM list_sort(list(DISTINCT content) FILTER (NOT is_new))
)
SELECT league, season, team_id, kickoff,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change,
       old_rows, new_rows
FROM differing
"""

_ENTRY_WITHOUT_NAN = ", ".join(
    (
        f"nullif({field.name}, 'NaN')"
        if field.dataType.typeName() == "double"
        else field.name
    )
    for field in MATCH_HISTORY
)


def _aggregate_by_match(rosters_sql: str) -> str:
    return f"""
    SELECT match_id, list_sort(list(({_ENTRY_WITHOUT_NAN}))) AS entries, {total("xg")} AS xg
    FROM ({rosters_sql}) GROUP BY match_id
    """


MERGE_REVISED_MATCHES = f"""
SELECT match_id,
       CASE WHEN stored.entries IS NULL THEN 'insert'
            WHEN stored.entries IS NOT DISTINCT FROM fetched.entries THEN 'keep' ELSE 'replace' END AS action,
       coalesce(len(stored.entries), 0) AS rows_before, len(fetched.entries) AS rows_after,
       coalesce(stored.xg, 0) AS xg_before, fetched.xg AS xg_after
FROM ({_aggregate_by_match(EXTRACT_MATCH_ROSTERS)}) AS fetched
LEFT JOIN ({_aggregate_by_match("FROM match_history")}) AS stored USING (match_id)
"""
