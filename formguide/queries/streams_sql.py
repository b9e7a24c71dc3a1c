"""DuckDB SQL for the output tables of the streaming queries after all available input is processed."""

from formguide.queries.features_sql import (
    CURRENT_TEAM_FORM,
    TEAM_MATCH_TOTALS,
    format_each,
)
from formguide.queries.models_sql import knn_predictions_sql
from formguide.queries.pages_sql import (
    LEAGUE_SEASON_FILTER,
    KEYED_PAGES,
    ORDER_BY_LATEST,
    history_rows,
    listings,
    roster_rows,
    total,
    with_payload,
    with_reject_reason,
)
from formguide.queries.preparation_sql import (
    ENCODED_FEATURES,
    SPLIT_ROWS,
    missing,
    with_scaled_features,
)
from formguide.schemas import FEATURES, LAGS, MEASURES

_VALIDATED_MATCH_FETCHES = with_reject_reason(
    f"FROM ({KEYED_PAGES}) WHERE kind = 'match'"
)
_NEW_MATCH_LISTINGS = (
    f"FROM ({listings(KEYED_PAGES)}) ANTI JOIN match_history USING (match_id)"
)

_EARLIEST_VALID_MATCH_PAGES = f"""
FROM ({_VALIDATED_MATCH_FETCHES}) SEMI JOIN ({_NEW_MATCH_LISTINGS}) USING (match_id)
WHERE CASE WHEN reason IS NULL THEN len(json_keys(payload, '$.h') || json_keys(payload, '$.a')) > 0 END
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at, html DESC) = 1
"""

STREAM_NEW_MATCHES = roster_rows(_EARLIEST_VALID_MATCH_PAGES)

_LATEST_VALID_LEAGUE_PAGES = f"""
FROM ({with_payload(f"FROM ({KEYED_PAGES}) WHERE {LEAGUE_SEASON_FILTER}", "'teamsData'")})
WHERE payload_type = 'OBJECT' QUALIFY row_number() OVER (PARTITION BY url {ORDER_BY_LATEST}) = 1
"""

STREAM_TABLE_HISTORY = history_rows(_LATEST_VALID_LEAGUE_PAGES)

STREAM_MATCH_BACKLOG = f"""
WITH listed AS (SELECT match_id, min(fetched_at) AS first_listed_at FROM ({_NEW_MATCH_LISTINGS}) GROUP BY match_id),
accepted AS (
    SELECT match_id, min(fetched_at) AS first_accepted_at FROM ({_VALIDATED_MATCH_FETCHES}) WHERE reason IS NULL GROUP BY match_id
)
SELECT *, first_accepted_at IS NULL AS waiting,
       if(waiting, NULL, greatest(date_sub('second', first_listed_at, first_accepted_at), 0)) AS wait_seconds
FROM listed LEFT JOIN accepted USING (match_id)
"""

STREAM_WEEKLY_FETCHES = f"""
SELECT date_trunc('week', fetched_at)::DATE AS week_start, kind,
       CASE WHEN kind = 'match' THEN coalesce(reason, 'accepted') WHEN html <> '' THEN 'fetched' ELSE 'empty' END
       AS status,
       count(*) AS fetches, coalesce(sum(length(html)), 0)::BIGINT AS characters
FROM ({with_reject_reason(KEYED_PAGES)})
GROUP BY ALL
"""

STREAM_TEAM_MATCH_TOTALS = f"""
SELECT match_id, match_date, team, h_a, count(*) AS entries, {format_each(total("{0}") + " AS {0}", MEASURES)}
FROM match_history WHERE h_a IS NOT NULL
GROUP BY match_id, match_date, team, h_a
"""

STREAM_TEAM_FORM = f"""
SELECT team, match_id AS last_match_id, last_match_date, {format_each("{0}", LAGS)}
FROM ({CURRENT_TEAM_FORM}) JOIN (FROM ({TEAM_MATCH_TOTALS}) WHERE match_rank = 1) USING (team)
"""

STREAM_GOAL_SCORING = f"""
WITH arrivals AS (
    SELECT *, CASE WHEN {" OR ".join(map(missing, FEATURES))} THEN 'incomplete'
                   WHEN h_a NOT IN ('h', 'a') THEN 'bad_side' ELSE 'scored' END AS status
    FROM training_rows
), model_and_arrivals AS (
    FROM ({SPLIT_ROWS}) WHERE split = 'train'
    UNION ALL BY NAME SELECT row_id, 'arriving' AS split, {ENCODED_FEATURES} FROM arrivals WHERE status = 'scored'
)
SELECT row_id, match_id, team, status, knn_goal_pred
FROM arrivals LEFT JOIN ({knn_predictions_sql(with_scaled_features("FROM model_and_arrivals"), "split = 'arriving'")}) USING (row_id)
"""
