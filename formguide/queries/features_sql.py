"""DuckDB reference SQL for the form and training table queries. Lags use self-joins on rank instead of windows."""

from formguide.queries.pages_sql import (
    MATCH_HISTORY_AFTER_INGEST,
    TABLE_HISTORY_AFTER_INGEST,
    total,
)
from formguide.schemas import LAGS, LEAGUE_METRICS, MEASURES, PRESSING_COLUMNS, RATES
from formguide.site import DEFAULT_LEAGUE


def format_each(template: str, names, separator: str = ", ") -> str:
    """Substitute each of ``names`` for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def _totals_sql(rosters: str = "match_history") -> str:
    return f"""
    SELECT team, row_number() OVER (PARTITION BY team ORDER BY match_date DESC, match_id, h_a)::INT AS match_rank,
           match_id, match_date, h_a, {format_each(total("{0}") + " AS {0}", MEASURES)}
    FROM {rosters} WHERE h_a IS NOT NULL
    GROUP BY team, match_id, match_date, h_a
    """


def daily_league_values_sql(league_rows: str, keys: str) -> str:
    return f"""
    SELECT {keys}, match_date, count(*) AS variants, {format_each("if(count(*) = 1, min({0}), NULL) AS {0}", LEAGUE_METRICS)}
    FROM (SELECT DISTINCT {keys}, kickoff::DATE AS match_date, {format_each("{0}", LEAGUE_METRICS)} FROM {league_rows})
    GROUP BY {keys}, match_date
    """


def _form_columns_sql(lag_expr: str) -> str:
    """Build the form columns as aggregates over a team's ``slot`` rows; ``lag_expr`` is each row's lag in matches."""
    lags = (
        f"min(slot.{measure}) FILTER ({lag_expr} = {lag}) AS {name}"
        for name, (measure, lag) in LAGS.items()
    )
    rates = (
        f"coalesce(sum(slot.{flag}) FILTER ({lag_expr} <= 5), 0) / 5 AS {rate}"
        for rate, flag in RATES.items()
    )
    pressing = (
        f"min(slot.{name}) FILTER ({lag_expr} = 1) AS {name}"
        for name in PRESSING_COLUMNS
    )
    return ", ".join((*lags, *rates, *pressing))


def _feature_ctes(
    league: str | None = DEFAULT_LEAGUE,
    rosters: str = "match_history",
    results: str = "table_history",
) -> str:
    """Return the feature build CTEs for ``league``, or for all leagues if it is None."""
    return f"""
    WITH rosters AS MATERIALIZED (FROM {rosters}),
    league_rows AS MATERIALIZED (FROM {results} WHERE {f"league = '{league}'" if league else "true"}),
    league_teams AS (SELECT DISTINCT league, team FROM league_rows),
    anchors AS (
        SELECT league, match_id, match_date, min(team) AS anchor
        FROM rosters JOIN league_teams USING (team) GROUP BY ALL
    ), pairs AS (
        SELECT DISTINCT anchors.*, team AS other
        FROM anchors LEFT JOIN rosters ON rosters.match_id = anchors.match_id AND team <> anchor
    ), fixtures AS (
        SELECT league, match_id, match_date, anchor AS team, other AS opponent FROM pairs
        UNION ALL SELECT league, match_id, match_date, other, anchor FROM pairs
    ), played AS MATERIALIZED (
        FROM ({_totals_sql("rosters")}) JOIN league_teams USING (team)
        LEFT JOIN ({daily_league_values_sql("league_rows", "league, team")}) USING (league, team, match_date)
    ), form AS (
        SELECT now.league, now.team, now.match_rank, now.match_id, now.match_date AS played_on, now.h_a, now.goals,
               {_form_columns_sql("slot.match_rank - now.match_rank")}
        FROM (SELECT *, match_rank + unnest([1, 2, 3, 4, 5]) AS slot_rank FROM played) AS now
        LEFT JOIN played AS slot ON slot.league = now.league AND slot.team = now.team AND slot.match_rank = slot_rank
        GROUP BY ALL
    ), sides AS (
        FROM fixtures LEFT JOIN form USING (league, team, match_id)
        LEFT JOIN (SELECT league, team AS opponent, match_id, max(match_rank) AS opponent_rank FROM played GROUP BY ALL)
        USING (league, opponent, match_id)
    )"""


def _opponent_join_sql(rank_column: str, alias: str) -> str:
    join_condition = f"{alias}.league = sides.league AND {alias}.team = sides.opponent"
    return f"LEFT JOIN played AS {alias} ON {join_condition} AND {alias}.match_rank = sides.{rank_column} + 1"


def _feature_columns_sql(team_alias: str, opponent_alias: str) -> str:
    return f"""
    {format_each("{0}", (f"{team_alias}.{name}" for name in LAGS))}, {format_each(f"coalesce({team_alias}.{{0}}, 0) AS {{0}}", RATES)},
    {format_each(team_alias + ".{0}", PRESSING_COLUMNS)}, {format_each(opponent_alias + ".{0} AS {0}_opp", PRESSING_COLUMNS)}
    """


def _training_rows_sql(rank_column: str = "opponent_rank") -> str:
    return f"""
    SELECT sides.league, sides.match_id, sides.match_date, sides.team, opponent, sides.match_rank,
           sides.match_date AS short_date, sides.h_a, {_feature_columns_sql("sides", "rival")}, sides.goals
    FROM sides {_opponent_join_sql(rank_column, "rival")}
    """


TEAM_MATCH_TOTALS = _totals_sql()

TEAM_STAT_LAGS = f"""
WITH figures AS (UNPIVOT ({TEAM_MATCH_TOTALS}) ON {format_each("{0}", MEASURES)} INTO NAME measure VALUE figure)
SELECT now.team, now.match_rank, now.match_id, now.measure,
       {format_each("min(slot.figure) FILTER (back = {0}) AS lag_{0}", range(6))}
FROM (SELECT *, unnest(range(6)) AS back FROM figures) AS now
JOIN figures AS slot ON slot.team = now.team AND slot.measure = now.measure AND slot.match_rank = now.match_rank + back
GROUP BY ALL
"""

FIXTURE_LIST = (
    f"{_feature_ctes()} SELECT match_id, match_date, team, opponent FROM fixtures"
)

MATCH_LEAGUE_VALUES = f"""{_feature_ctes()}
SELECT team, match_rank, match_id, match_date, coalesce(variants, 0) AS variants, {format_each("{0}", LEAGUE_METRICS)}
FROM played
"""

FORM_RATES = f"{_feature_ctes()} SELECT team, match_rank, match_id, played_on AS match_date, {format_each('{0}', RATES)} FROM form"

BUILD_TRAINING_DATA = (
    f"SELECT * EXCLUDE (league) FROM ({_feature_ctes()} {_training_rows_sql()})"
)

BUILD_TRAINING_DATA_OWN_RANK = f"SELECT * EXCLUDE (league) FROM ({_feature_ctes()} {_training_rows_sql('match_rank')})"

BUILD_TRAINING_DATA_ALL_LEAGUES = f"{_feature_ctes(None)} {_training_rows_sql()}"

OPPONENT_LOOKUP_AUDIT = f"""{_feature_ctes()}
SELECT year(sides.match_date)::INT AS match_year,
       CASE WHEN opponent_rank = sides.match_rank THEN 'right'
            WHEN opponent_rank < sides.match_rank THEN 'stale'
            WHEN opponent_rank = sides.match_rank + 1 THEN 'same_match' ELSE 'future' END AS verdict,
       count(*) AS fixtures,
       count(*) FILTER ({format_each("meant.{0} IS DISTINCT FROM taken.{0}", PRESSING_COLUMNS, " OR ")}) AS changed
FROM sides {_opponent_join_sql("opponent_rank", "meant")} {_opponent_join_sql("match_rank", "taken")}
WHERE sides.match_rank IS NOT NULL AND opponent_rank IS NOT NULL
GROUP BY ALL
"""

_CTES_AFTER_INGEST = _feature_ctes(
    rosters=f"({MATCH_HISTORY_AFTER_INGEST})", results=f"({TABLE_HISTORY_AFTER_INGEST})"
)

TRAINING_DATA_AFTER_INGEST = (
    f"SELECT * EXCLUDE (league) FROM ({_CTES_AFTER_INGEST} {_training_rows_sql()})"
)

UPDATE_TRAINING_DATA = f"""
WITH versions AS (
    SELECT *, (match_date, h_a, {format_each("round({0}, 8)", [*LAGS, *RATES, "goals"])}, {format_each("{0}, {0}_opp", PRESSING_COLUMNS)})
              AS content
    FROM (SELECT *, false AS is_new FROM ({BUILD_TRAINING_DATA})
          UNION ALL BY NAME SELECT *, true AS is_new FROM ({TRAINING_DATA_AFTER_INGEST}))
), differing AS (
    SELECT match_id, team, opponent,
           count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_after
    FROM versions GROUP BY ALL
    HAVING list_sort(list(content) FILTER (is_new)) IS DISTINCT FROM list_sort(list(content) FILTER (NOT is_new))
)
SELECT match_id, team, opponent,
       CASE WHEN rows_before = 0 THEN 'insert' WHEN rows_after = 0 THEN 'delete' ELSE 'update' END AS change,
       rows_before, rows_after
FROM differing
"""

CURRENT_TEAM_FORM = f"""
SELECT team, count(*) AS matches, max(match_date) AS last_match_date, {_form_columns_sql("match_rank")}
FROM (FROM ({TEAM_MATCH_TOTALS}) LEFT JOIN ({daily_league_values_sql("table_history", "team")}) USING (team, match_date)) AS slot
GROUP BY team
"""

UPCOMING_FIXTURE_FEATURES = f"""
WITH team_form AS ({CURRENT_TEAM_FORM}),
announced AS (
    FROM upcoming_fixtures
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY
        kickoff DESC NULLS LAST, home_team DESC NULLS LAST, away_team DESC NULLS LAST, league DESC) = 1
), sides AS (
    SELECT match_id, league, kickoff, home_team AS team, away_team AS opponent, 'h' AS h_a FROM announced
    UNION ALL SELECT match_id, league, kickoff, away_team, home_team, 'a' FROM announced
)
SELECT sides.*, {_feature_columns_sql("own", "rival")}
FROM sides LEFT JOIN team_form AS own ON own.team = sides.team LEFT JOIN team_form AS rival ON rival.team = opponent
"""


def _lag_column_sql(column: str, lag: int, suffix: str = "") -> str:
    team_column, rank_column = (
        ("opponent", "opponent_rank") if suffix else ("team", "match_rank")
    )
    subquery = f"SELECT {column} FROM past WHERE past.team = sides.{team_column} AND past.match_rank = sides.{rank_column} + {lag}"
    return f"({subquery}) AS {column}_lag_{lag}{suffix}"


FIXTURE_STAT_LOOKUP = f"""
{_feature_ctes()}, agreed AS (
    SELECT team, kickoff::DATE AS match_date,
           {format_each("if(count(DISTINCT [{0}]) = 1 AND NOT isnan(min({0})), min({0}), NULL) AS {0}", ["xga", "missed"])}
    FROM league_rows GROUP BY ALL
), past AS (FROM played LEFT JOIN agreed USING (team, match_date))
SELECT match_id, match_date, team, opponent, match_rank,
       {", ".join(_lag_column_sql(measure, lag, "_opp") for measure, lag in LAGS.values())}, {_lag_column_sql("shots", 10)},
       {_lag_column_sql("missed", 0)}, {_lag_column_sql("xga", 1)}, {_lag_column_sql("xga", 1, "_opp")}, {_lag_column_sql("missed", 2, "_opp")}
FROM sides
"""

LINEUP_FORM_FEATURES = f"""
WITH appearances AS (
    SELECT player_id, match_id, match_date, team, h_a, coalesce(sum(minutes_played), 0) AS minutes,
           {format_each(total("{0}") + " AS {0}", ["goals", "xg", "xa"])}
    FROM match_history WHERE player_id IS NOT NULL AND h_a IS NOT NULL GROUP BY ALL
), earlier AS (
    SELECT days.match_date AS day, past.*
    FROM (SELECT DISTINCT player_id, match_date FROM appearances) AS days
    JOIN appearances AS past ON past.player_id = days.player_id AND past.match_date < days.match_date
    QUALIFY row_number() OVER (PARTITION BY past.player_id, day ORDER BY past.match_date DESC, match_id, team, h_a) <= 5
)
SELECT now.match_id, now.match_date, now.team, now.h_a, count(DISTINCT now.player_id) AS players,
       count(*) FILTER (day IS NULL) AS newcomers,
       {format_each("coalesce(sum(earlier.{0}), 0) / 5 AS form_{0}", ["minutes", "goals", "xg", "xa"])}
FROM appearances AS now LEFT JOIN earlier ON earlier.player_id = now.player_id AND day = now.match_date
GROUP BY ALL
"""
