"""DuckDB SQL for the queries on the history tables."""

from formguide.queries.features_sql import (
    TEAM_MATCH_TOTALS,
    format_each,
    daily_league_values_sql,
)
from formguide.queries.pages_sql import (
    MATCH_HISTORY_AFTER_INGEST,
    PLAYER_HISTORY_AFTER_INGEST,
    TABLE_HISTORY_AFTER_INGEST,
    total,
)
from formguide.schemas import MEASURES

MATCH_HISTORY_AUDIT = f"""
WITH entries AS (
    SELECT *, count(DISTINCT match_id) OVER (PARTITION BY team, match_date) AS matches_that_day FROM match_history
), checked AS (
    SELECT match_id, count(*) AS roster_rows,
           count(DISTINCT team) <> 2 AS team_count,
           bool_or(team = '') AS empty_team,
           NOT list_has_all(list(h_a), ['h', 'a']) AS missing_side,
           bool_or(coalesce(h_a, '') NOT IN ('h', 'a')) AS unknown_side,
           count(DISTINCT match_date) > 1 AS several_dates,
           count(roster_id) > count(DISTINCT roster_id) AS repeated_entry,
           bool_or({format_each("{0} IS NULL OR isnan({0})", MEASURES, " OR ")}) AS missing_measure,
           max(matches_that_day) > 1 AS same_day
    FROM entries GROUP BY match_id
)
SELECT match_id, fault, roster_rows
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (match_id, roster_rows)) INTO NAME fault VALUE found)
WHERE found
"""

REPAIR_DOUBLE_APPENDS = f"""
SELECT match_id, rows_before, rows_after, goals_before, goals_after
FROM (SELECT match_id, count(*) AS rows_before, {total("goals")} AS goals_before FROM match_history GROUP BY ALL)
JOIN (SELECT match_id, count(*) AS rows_after, {total("goals")} AS goals_after
      FROM (SELECT DISTINCT * FROM match_history) GROUP BY ALL) USING (match_id)
WHERE rows_after < rows_before
"""

LINK_LEAGUE_MATCHES = rf"""
WITH entries AS MATERIALIZED (
    SELECT *, row_number() OVER () AS entry
    FROM (SELECT DISTINCT league, season, team_id, team, kickoff, h_a, scored, missed FROM table_history)
), scores AS (
    SELECT match_id, {total("if(h_a = 'h', goals, own_goals)")} AS home,
           {total("if(h_a = 'a', goals, own_goals)")} AS away
    FROM match_history WHERE h_a IN ('h', 'a') GROUP BY match_id
), pairs AS (
    SELECT entry, match_id, h_a, min(abs(match_date - kickoff::DATE)) AS days,
           bool_or(scored = if(h_a = 'h', home, away) AND missed = if(h_a = 'h', away, home)) IS NOT TRUE AS differs
    FROM entries JOIN match_history AS roster USING (h_a) JOIN scores USING (match_id)
    WHERE h_a IN ('h', 'a') AND abs(match_date - kickoff::DATE) <= 1
      AND trim(lower(nfc_normalize(entries.team)), E' \t\r\n') = trim(lower(nfc_normalize(roster.team)), E' \t\r\n')
    GROUP BY entry, match_id, h_a
), judged AS (
    SELECT entry, match_id, count(*) OVER (PARTITION BY entry ORDER BY differs, days) = 1
                        AND count(*) OVER (PARTITION BY match_id, h_a ORDER BY differs, days) = 1 AS linked
    FROM pairs
)
SELECT entries.* EXCLUDE (entry), coalesce(status, 'unmatched') AS status, match_id
FROM entries LEFT JOIN (
    SELECT entry, if(bool_or(linked), 'linked', 'ambiguous') AS status, max(match_id) FILTER (linked) AS match_id
    FROM judged GROUP BY entry
) USING (entry)
"""

UNMATCHED_TEAM_NAMES = r"""
WITH known AS (SELECT DISTINCT team AS name FROM table_history),
strangers AS (
    SELECT team, count(*) AS roster_rows, count(DISTINCT match_id) AS matches
    FROM match_history ANTI JOIN known ON team = name GROUP BY team
)
SELECT team, roster_rows, matches, count(name) AS candidates, min(name) AS suggestion
FROM strangers LEFT JOIN known
ON trim(lower(nfc_normalize(team)), E' \t\r\n') = trim(lower(nfc_normalize(name)), E' \t\r\n')
GROUP BY ALL
"""

LABEL_SCORE_MISMATCHES = f"""
WITH official AS (
    SELECT team, kickoff::DATE AS match_date, min(scored) AS scored
    FROM table_history GROUP BY ALL HAVING count(DISTINCT scored) = 1
), differing AS (
    SELECT match_id, match_date, team, h_a, goals, scored,
           (SELECT {total("own_goals")} FROM match_history AS other
            WHERE other.match_id = totals.match_id AND other.team <> totals.team) AS opponent_own_goals
    FROM ({TEAM_MATCH_TOTALS}) AS totals JOIN official USING (team, match_date)
    WHERE goals <> scored
)
SELECT *, goals + opponent_own_goals = scored AS explained FROM differing
"""

LEAGUE_MIRROR_MISMATCHES = f"""
WITH sides AS (
    FROM ({TEAM_MATCH_TOTALS}) LEFT JOIN ({daily_league_values_sql("table_history", "team")}) USING (team, match_date)
    QUALIFY count(*) OVER (PARTITION BY match_id, match_date) = 2
)
SELECT match_id, match_date, home.team AS home_team, away.team AS away_team,
       (home.wins <> away.loses OR home.loses <> away.wins OR home.draws <> away.draws) IS TRUE AS results_differ,
       (home.ppda_att <> away.ppda_allowed_att OR home.ppda_allowed_att <> away.ppda_att
        OR home.ppda_def <> away.ppda_allowed_def OR home.ppda_allowed_def <> away.ppda_def) IS TRUE AS pressing_differs
FROM (FROM sides WHERE h_a = 'h') AS home JOIN (FROM sides WHERE h_a = 'a') AS away USING (match_id, match_date)
WHERE results_differ OR pressing_differs
"""

PLAYER_SEASON_RECONCILIATION = f"""
WITH listed AS (
    SELECT player_id, season,
           coalesce(sum(games), 0)::BIGINT AS listed_games, coalesce(sum(goals), 0)::BIGINT AS listed_goals
    FROM (SELECT DISTINCT * FROM player_history) WHERE player_id IS NOT NULL GROUP BY ALL
), entries AS (
    SELECT player_id, year(match_date - INTERVAL 7 MONTH)::VARCHAR AS season, match_id, goals FROM match_history
)
SELECT player_id, season, listed_games, listed_goals,
       count(match_id) AS roster_games, {total("goals")} AS roster_goals,
       CASE WHEN roster_games < listed_games THEN 'missing' WHEN roster_games > listed_games THEN 'extra'
            WHEN roster_goals <> listed_goals THEN 'goals_differ' ELSE 'ok' END AS status
FROM listed LEFT JOIN entries USING (player_id, season)
GROUP BY player_id, season, listed_games, listed_goals
"""

LEAGUE_STANDINGS = f"""
WITH clubs AS (
    SELECT league, season, team_id, min(team) AS team, count(*) AS played,
           {format_each("coalesce(sum({0}), 0)::BIGINT AS {0}", ["wins", "draws", "loses", "scored", "missed"])},
           (3 * coalesce(sum(wins), 0) + coalesce(sum(draws), 0))::BIGINT AS points,
           {total("xg")} AS xg, {total("xga")} AS xga,
           sum(ppda_att + 0 * ppda_def) / nullif(sum(ppda_def + 0 * ppda_att), 0) AS ppda
    FROM (SELECT DISTINCT * FROM table_history) WHERE team_id IS NOT NULL
    GROUP BY league, season, team_id
)
SELECT *, rank() OVER (PARTITION BY league, season ORDER BY points DESC, scored - missed DESC, scored DESC)::INT
          AS place
FROM clubs
"""

EXPECTED_POINTS = """
WITH matches AS (
    SELECT *, 3 * wins + draws AS won,
           coalesce(won IS NOT NULL AND xg BETWEEN 0 AND 100 AND xga BETWEEN 0 AND 100, false) AS priced,
           list_transform(range(if(priced, 61, 0)), lambda n: exp(-xg) * pow(xg, n) / gamma(n + 1)) AS own,
           list_transform(range(if(priced, 61, 0)), lambda n: exp(-xga) * pow(xga, n) / gamma(n + 1)) AS other
    FROM (SELECT DISTINCT * FROM table_history) WHERE team_id IS NOT NULL
)
SELECT league, season, team_id, min(team) AS team, count(*) FILTER (priced) AS matches,
       coalesce(sum(won) FILTER (priced), 0)::BIGINT AS points,
       coalesce(sum(list_sum(list_transform(own, lambda p, i: p * (3 * list_sum(other[:i]) - 2 * other[i])))), 0)
       AS expected_points, count(*) FILTER (NOT priced) AS unpriced_matches,
       coalesce(sum(won) FILTER (NOT priced), 0)::BIGINT AS unpriced_points, points - expected_points AS luck
FROM matches GROUP BY league, season, team_id
"""

TOP_SCORERS = f"""
WITH players AS (
    SELECT league, season, player_id, min(player) AS player,
           {format_each("coalesce(sum({0}), 0)::BIGINT AS {0}", ["goals", "minutes_played"])}, {total("xg")} AS xg
    FROM (SELECT DISTINCT * FROM player_history) WHERE player_id IS NOT NULL
    GROUP BY league, season, player_id
)
SELECT league, season, player_id, player, rank() OVER (PARTITION BY league, season ORDER BY goals DESC)::INT AS place,
       goals, minutes_played, xg, 90 * goals / nullif(minutes_played, 0) AS goals_per_90
FROM players QUALIFY place <= 10 AND goals >= 1
"""


def _season_summary_sql(stage: str, table: str, source_sql: str) -> str:
    season = (
        "year(match_date - INTERVAL 7 MONTH)::VARCHAR"
        if table == "match_history"
        else "season"
    )
    return f"""
    SELECT '{stage}' AS stage, '{table}' AS table_name, {season} AS season, count(*) AS stored_rows,
           count(DISTINCT team) AS teams, {total("xg")} AS total_xg
    FROM ({source_sql}) GROUP BY 3
    """


_TABLES_AFTER_INGEST = {
    "table_history": TABLE_HISTORY_AFTER_INGEST,
    "player_history": PLAYER_HISTORY_AFTER_INGEST,
    "match_history": MATCH_HISTORY_AFTER_INGEST,
}
QUERY_HISTORY_BY_NAME = " UNION ALL ".join(
    f"{_season_summary_sql('before', table, f'FROM {table}')} UNION ALL {_season_summary_sql('after', table, sql)}"
    for table, sql in _TABLES_AFTER_INGEST.items()
)
