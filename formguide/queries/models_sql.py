"""DuckDB SQL for the KNN queries. Uses brute-force search, so it is only suitable for small tables."""

from formguide.queries.features_sql import (
    TRAINING_DATA_AFTER_INGEST,
    UPCOMING_FIXTURE_FEATURES,
    format_each,
)
from formguide.queries.pages_sql import MATCH_HISTORY_AFTER_INGEST
from formguide.queries.preparation_sql import (
    ENCODED_FEATURES,
    PREPARE_MODEL_ROWS,
    STANDARDIZE_EACH_SPLIT,
    STANDARDIZE_FEATURES,
    fold,
    missing,
    with_scaled_features,
    with_split,
)
from formguide.schemas import FEATURES

_EUCLIDEAN_DISTANCE = f"sqrt({format_each('(asking.{0} - example.{0}) * (asking.{0} - example.{0})', FEATURES, ' + ')})"
_MANHATTAN_DISTANCE = format_each("abs(asking.{0} - example.{0})", FEATURES, " + ")
_ROUNDED_DISTANCE = (
    f"round(if(asking.p = 1, {_MANHATTAN_DISTANCE}, {_EUCLIDEAN_DISTANCE}), 9)"
)


def _nearest_neighbours_sql(
    source_sql: str,
    query_filter: str,
    join_condition: str,
    distance: str = _EUCLIDEAN_DISTANCE,
    k: str = "26",
) -> str:
    """Build SQL for the ``k`` nearest neighbours (at most 29) of each row matching ``query_filter``.

    Only rows that satisfy ``join_condition`` are candidate neighbours.
    """
    return f"""
    WITH points AS MATERIALIZED (SELECT *, row_number() OVER () AS point FROM ({source_sql})),
    lists AS (
        SELECT asking.point, min(struct_pack(distance := {distance}, neighbour_row_id := example.row_id,
                                             neighbour_goals := example.goals), 29) AS nearest
        FROM (FROM points WHERE {query_filter}) AS asking JOIN points AS example ON {join_condition}
        GROUP BY asking.point
    )
    SELECT * EXCLUDE ({format_each("{0}", FEATURES)})
    FROM (SELECT point, generate_subscripts(nearest, 1)::INT AS neighbour_rank, unnest(nearest, recursive := true)
          FROM lists)
    JOIN points AS asking USING (point)
    WHERE neighbour_rank <= {k}
    """


def _majority_vote_sql(neighbours_sql: str, group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, neighbour_goals AS knn_goal_pred, count(*)::INT AS votes
    FROM ({neighbours_sql}) GROUP BY {group_keys}, neighbour_goals
    QUALIFY row_number() OVER (PARTITION BY {group_keys} ORDER BY votes DESC, neighbour_goals) = 1
    """


def knn_predictions_sql(source_sql: str, query_filter: str = "true") -> str:
    """Build SQL for the majority vote of the 26 nearest training rows for each row matching ``query_filter``.

    ``source_sql`` must return scaled features and a ``split`` column.
    """
    return _majority_vote_sql(
        _nearest_neighbours_sql(source_sql, query_filter, "example.split = 'train'"),
        "row_id, split, goals",
    )


def _search(source_sql: str) -> str:
    folds_sql = f"SELECT *, unnest([1, 2]) AS p FROM (SELECT *, {fold(10)} AS fold FROM ({source_sql}))"
    neighbours_sql = _nearest_neighbours_sql(
        folds_sql,
        "true",
        "example.p = asking.p AND example.fold <> asking.fold",
        _ROUNDED_DISTANCE,
        "29",
    )
    neighbours_per_k_sql = (
        f"SELECT *, unnest(range(neighbour_rank, 30))::INT AS k FROM ({neighbours_sql})"
    )
    return f"""
    WITH by_fold AS (
        SELECT k, p, fold, count(*) FILTER (knn_goal_pred = goals) AS hits, count(*) AS n
        FROM (SELECT *, unnest(range(1, 30))::INT AS k FROM ({folds_sql}))
        LEFT JOIN ({_majority_vote_sql(neighbours_per_k_sql, "row_id, k, p")}) USING (row_id, k, p)
        GROUP BY ALL
    )
    SELECT k, p, coalesce(sum(hits), 0)::BIGINT AS correct, avg(hits / n) AS mean_accuracy,
           row_number() OVER (ORDER BY round(mean_accuracy, 12) DESC, k, p) = 1 AS best
    FROM (SELECT range::INT AS k, unnest([1, 2]) AS p FROM range(1, 30)) LEFT JOIN by_fold USING (k, p)
    GROUP BY k, p
    """


KNN_GOAL_PREDICTIONS = knn_predictions_sql(STANDARDIZE_FEATURES)

KNN_NEIGHBOURS = f"""
SELECT row_id, neighbour_rank, neighbour_row_id, distance, neighbour_goals
FROM ({_nearest_neighbours_sql(STANDARDIZE_FEATURES, "split = 'test'", "example.split = 'train'")})
"""

KNN_CONFUSION_MATRIX = f"""
SELECT goals, knn_goal_pred, count(*) AS n,
       n / sum(n) OVER (PARTITION BY goals) AS share_of_actual,
       n / sum(n) OVER (PARTITION BY knn_goal_pred) AS share_of_predicted
FROM ({knn_predictions_sql(STANDARDIZE_FEATURES, "split = 'test'")})
GROUP BY goals, knn_goal_pred
"""

KNN_CALIBRATION = f"""
SELECT votes, count(*) AS n,
       votes / (SELECT least(count(*), 26) FROM ({STANDARDIZE_FEATURES}) WHERE split = 'train') AS vote_share,
       avg((knn_goal_pred = goals)::INT) AS accuracy, avg(pow(knn_goal_pred - goals, 2)) AS mse
FROM ({knn_predictions_sql(STANDARDIZE_FEATURES, "split = 'test'")})
GROUP BY votes
"""

KNN_PARAMETER_SEARCH = _search(PREPARE_MODEL_ROWS)

_WITH_BEST_PARAMS = f"""
WITH chosen AS MATERIALIZED (FROM ({_search(f"FROM ({STANDARDIZE_FEATURES}) WHERE split = 'train'")}) WHERE best)
SELECT *, (SELECT k FROM chosen) AS k, (SELECT p FROM chosen) AS p FROM ({STANDARDIZE_FEATURES})
"""
_TUNED_NEIGHBOURS = _nearest_neighbours_sql(
    _WITH_BEST_PARAMS,
    "split = 'test'",
    "example.split = 'train'",
    _ROUNDED_DISTANCE,
    "asking.k",
)

KNN_TUNED_PREDICTIONS = f"SELECT * EXCLUDE (votes) FROM ({_majority_vote_sql(_TUNED_NEIGHBOURS, 'row_id, k, p, goals')})"

_YEARLY_SPLITS = f"""
WITH model_rows AS ({PREPARE_MODEL_ROWS})
SELECT *, if(year = tested, 'test', 'train') AS split,
       count(*) FILTER (year < tested) OVER (PARTITION BY tested) AS train_rows
FROM model_rows JOIN (SELECT DISTINCT year AS tested FROM model_rows) ON year <= tested
"""
_YEARLY_NEIGHBOURS = _nearest_neighbours_sql(
    with_scaled_features(
        _YEARLY_SPLITS, "FILTER (split = 'train') OVER (PARTITION BY tested)"
    ),
    "split = 'test' AND train_rows >= 26",
    "example.split = 'train' AND example.tested = asking.tested",
)

YEARLY_BACKTEST = f"""
SELECT year, train_rows, count(*) AS test_rows,
       avg(pow(knn_goal_pred - goals, 2)) AS mse, avg((knn_goal_pred = goals)::INT) AS accuracy
FROM ({_majority_vote_sql(_YEARLY_NEIGHBOURS, "row_id, year, train_rows, goals")})
GROUP BY year, train_rows
"""

_COMPLETE_MATCHES = "SELECT match_id FROM model_rows GROUP BY match_id HAVING list_sort(list(h_a)) = [0, 1]"

MATCH_OUTCOME_PREDICTIONS = f"""
WITH model_rows AS ({PREPARE_MODEL_ROWS}),
split_rows AS (FROM model_rows JOIN ({with_split(_COMPLETE_MATCHES, "match_id")}) USING (match_id)),
sides AS (FROM ({knn_predictions_sql(with_scaled_features("FROM split_rows"), "split = 'test'")}) JOIN model_rows USING (row_id, goals))
SELECT match_id, home.team AS home_team, away.team AS away_team, home.goals AS home_goals, away.goals AS away_goals,
       home.knn_goal_pred AS home_pred, away.knn_goal_pred AS away_pred,
       ['away', 'draw', 'home'][2 + sign(home_goals - away_goals)] AS outcome,
       ['away', 'draw', 'home'][2 + sign(home_pred - away_pred)] AS outcome_pred
FROM (FROM sides WHERE h_a = 1) AS home JOIN (FROM sides WHERE h_a = 0) AS away USING (match_id)
"""

# The remaining statements cover queries that also run a random forest; the forest's output columns are omitted.

BASELINE_AND_KNN_ERRORS = f"""
WITH predicted AS MATERIALIZED ({KNN_GOAL_PREDICTIONS}),
commonest AS (SELECT goals FROM predicted WHERE split = 'train' GROUP BY goals ORDER BY count(*) DESC, goals LIMIT 1)
SELECT split, count(*) AS n,
       avg(pow(guess - goals, 2)) AS baseline_mse, avg((guess = goals)::INT) AS baseline_accuracy,
       avg(pow(knn_goal_pred - goals, 2)) AS knn_mse, avg((knn_goal_pred = goals)::INT) AS knn_accuracy
FROM (SELECT *, (FROM commonest) AS guess FROM predicted)
GROUP BY split
"""

_PER_SPLIT_SCALED_PREDICTIONS = knn_predictions_sql(STANDARDIZE_EACH_SPLIT)

KNN_TEST_RESULTS = f"""
SELECT row_id, match_id, team, {format_each("{0}", FEATURES)}, goals, knn_goal_pred
FROM ({STANDARDIZE_EACH_SPLIT}) JOIN ({_PER_SPLIT_SCALED_PREDICTIONS}) USING (row_id, split, goals)
JOIN (SELECT row_id, match_id, team FROM training_rows) USING (row_id)
WHERE split = 'test'
"""

UPCOMING_KNN_PREDICTIONS = f"""
WITH upcoming AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id, NOT ({" OR ".join(map(missing, FEATURES))}) AS complete
    FROM ({UPCOMING_FIXTURE_FEATURES})
), known_and_asked AS (
    SELECT *, 'train' AS split FROM ({PREPARE_MODEL_ROWS})
    UNION ALL BY NAME SELECT row_id, 'asked' AS split, {ENCODED_FEATURES} FROM upcoming WHERE complete
)
SELECT match_id, h_a, team, opponent, complete, knn_goal_pred
FROM upcoming LEFT JOIN ({knn_predictions_sql(with_scaled_features("FROM known_and_asked"), "split = 'asked'")}) USING (row_id)
"""

WEEKLY_KNN_ERRORS = f"""
WITH training_rows AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY match_id, match_date, team NULLS FIRST, opponent NULLS FIRST, match_rank)
           AS row_id, *
    FROM ({TRAINING_DATA_AFTER_INGEST})
)
SELECT (SELECT count(*) FROM ({MATCH_HISTORY_AFTER_INGEST})) AS history_rows,
       (SELECT count(*) FROM training_rows) AS exported_rows,
       count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows,
       avg(pow(knn_goal_pred - goals, 2)) FILTER (split = 'test') AS knn_mse,
       avg((knn_goal_pred = goals)::INT) FILTER (split = 'test') AS knn_accuracy
FROM ({_PER_SPLIT_SCALED_PREDICTIONS})
"""

SCORED_GOAL_COUNTS = f"""
SELECT row_id, unnest((SELECT list(DISTINCT goals) FROM ({STANDARDIZE_FEATURES}) WHERE split = 'train')) AS goal_count
FROM training_rows WHERE h_a IN ('h', 'a') AND NOT ({" OR ".join(map(missing, FEATURES))})
"""

PARTITIONED_KNN_NEIGHBOURS = KNN_NEIGHBOURS
