"""DuckDB SQL for the queries that clean, profile, split and scale the training rows."""

from formguide.queries.features_sql import format_each
from formguide.schemas import FEATURES, TRAINING_DATA

_NUMERIC_COLUMNS = ("match_id", "match_rank", *FEATURES, "goals")
_PRESENCE_CHECKS = {"string": "{0} <> ''", "double": "isfinite({0})"}


def missing(column: str) -> str:
    """Return a SQL predicate that is true when a training column is null, NaN, infinite or empty."""
    presence_check = _PRESENCE_CHECKS.get(
        TRAINING_DATA[column].dataType.simpleString(), "{0} IS NOT NULL"
    )
    return f"(({presence_check.format(column)}) IS NOT TRUE)"


def with_split(rows_sql: str, key: str = "row_id") -> str:
    """Return SQL that adds a ``split`` column, holding out 33% of the rows based on the hash of ``key``."""
    rank_expr = f"row_number() OVER (ORDER BY md5('42:' || {key}), {key})"
    return f"SELECT *, if({rank_expr} <= (33 * count(*) OVER () + 99) // 100, 'test', 'train') AS split FROM ({rows_sql})"


def with_scaled_features(
    rows_sql: str, window: str = "FILTER (split = 'train') OVER ()"
) -> str:
    """Return SQL that standardizes the features using their mean and standard deviation over ``window``."""
    stddev_expr = (
        f"if(min({{0}}) {window} = max({{0}}) {window}, 1, stddev_pop({{0}}) {window})"
    )
    return f"""
    SELECT * REPLACE ({format_each("if(abs({0}) <= 1e-9, 0, {0}) AS {0}", FEATURES)})
    FROM (SELECT * REPLACE ({format_each(f"({{0}} - avg({{0}}) {window}) / {stddev_expr} AS {{0}}", FEATURES)}) FROM ({rows_sql}))
    WHERE h_a IS NOT NULL
    """


def fold(num_folds: int, stratify_by: str = "goals") -> str:
    """Return SQL that assigns folds round-robin within each stratum, ordered by row_id."""
    return f"((row_number() OVER (PARTITION BY {stratify_by} ORDER BY row_id) - 1) % {num_folds})::INT"


ENCODED_FEATURES = (
    f"(h_a = 'h')::DOUBLE AS h_a, {format_each('{0}::DOUBLE AS {0}', FEATURES[1:])}"
)

PREPARE_MODEL_ROWS = f"""
SELECT row_id, match_id, match_rank, team, strftime(short_date, '%Y') AS year, {ENCODED_FEATURES}, goals
FROM training_rows
WHERE training_rows.h_a IN ('h', 'a') AND NOT ({" OR ".join(map(missing, TRAINING_DATA.names))})
"""

MISSING_VALUE_REPORT = f"""
WITH flags AS (SELECT [{", ".join(map(missing, TRAINING_DATA.names))}]::INT[] AS gaps FROM training_rows),
cells AS (SELECT unnest({TRAINING_DATA.names}) AS column_name, unnest(gaps) AS gap, list_sum(gaps) AS n FROM flags)
SELECT column_name, count(gap) AS total_rows, count(*) FILTER (gap = 1) AS missing_rows,
       count(*) FILTER (gap = 1 AND n = 1) AS only_missing_rows, avg(gap) AS missing_share
FROM (SELECT unnest({TRAINING_DATA.names}) AS column_name) LEFT JOIN cells USING (column_name)
GROUP BY column_name
"""

_UNPIVOTED_VALUES = f"""
SELECT unnest({list(_NUMERIC_COLUMNS)}) AS column_name, unnest([{format_each("{0}::DOUBLE", _NUMERIC_COLUMNS)}]) AS v, goals, year
FROM ({PREPARE_MODEL_ROWS})
"""

FEATURE_HISTOGRAMS = f"""
WITH cells AS ({_UNPIVOTED_VALUES}),
summary AS (
    SELECT column_name, count(*) AS total, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr,
           if(iqr = 0, floor(sqrt(total)), ceil((max(v) - min(v)) / (2 * iqr / pow(total, 1 / 3)))) AS wanted,
           least(greatest(wanted, 1), 50)::INT AS bins, if(min(v) = max(v), 0.5, 0)::DOUBLE AS padding,
           min(v) - padding AS low, (max(v) + padding - low) / bins AS width
    FROM cells GROUP BY column_name
), binned AS (
    SELECT column_name, least(floor((v - low) / width + 1e-9), bins - 1)::INT AS bin, v
    FROM cells JOIN summary USING (column_name)
)
SELECT column_name, bin, low + bin * width AS lo, low + (bin + 1) * width AS hi,
       count(v) AS n, count(v) / (total * width) AS density
FROM (SELECT *, unnest(range(bins))::INT AS bin FROM summary) LEFT JOIN binned USING (column_name, bin)
GROUP BY column_name, bin, low, width, total
"""

FEATURE_DENSITIES = f"""
WITH cells AS ({_UNPIVOTED_VALUES}),
summary AS (
    SELECT column_name, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) - 3 * h AS low, max(v) + 3 * h AS high
    FROM cells GROUP BY column_name HAVING min(v) < max(v)
), curves AS (
    SELECT column_name, point, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM (SELECT *, low + point * (high - low) / 199 AS x
          FROM (SELECT *, unnest(range(200))::INT AS point FROM summary))
    JOIN cells USING (column_name) GROUP BY ALL
)
SELECT * REPLACE (if(density < 1e-200, 0, density) AS density) FROM curves
"""

FEATURE_MOMENTS = f"""
WITH cells AS (
    SELECT *, (above - avg(above) OVER own) / nullif(stddev_pop(above) OVER own, 0) AS z
    FROM (SELECT *, v - min(v) OVER (PARTITION BY column_name) AS above FROM ({_UNPIVOTED_VALUES}))
    WINDOW own AS (PARTITION BY column_name)
), figures AS (
    SELECT column_name, count(v) AS n, min(v) AS minimum, max(v) AS maximum, avg(v) AS mean,
           stddev_pop(v) AS deviation, avg(pow(z, 3)) AS skewness, avg(pow(z, 4)) - 3 AS excess_kurtosis,
           nullif(corr(z, goals), 'NaN') AS goals_correlation
    FROM (SELECT unnest({list(_NUMERIC_COLUMNS)}) AS column_name) LEFT JOIN cells USING (column_name)
    GROUP BY column_name
)
SELECT * REPLACE ({format_each("if(abs({0}) <= 1e-9, 0, {0}) AS {0}", ["skewness", "excess_kurtosis", "goals_correlation"])})
FROM figures
"""

FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT *, (v - avg(v) OVER own) / stddev_pop(v) OVER own AS z, least(greatest(floor(z + 1e-9), -3), 2) AS bin
    FROM ({_UNPIVOTED_VALUES}) WHERE column_name NOT IN ('match_id', 'match_rank')
    WINDOW own AS (PARTITION BY column_name) QUALIFY min(v) OVER own < max(v) OVER own
), shares AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, bin) / count(*) OVER (PARTITION BY column_name) AS usual,
           count(*) OVER (PARTITION BY column_name, year, bin) / count(*) OVER (PARTITION BY column_name, year) AS seen
    FROM cells
)
SELECT column_name, year, count(*) AS n, avg(v) AS mean, avg(z) AS mean_shift,
       avg(greatest(1 - usual / seen, 0)) AS displaced_share
FROM shares GROUP BY column_name, year
"""

SPLIT_ROWS = with_split(PREPARE_MODEL_ROWS)
_SCALED_COLUMNS = f"row_id, split, {format_each('{0}', FEATURES)}, goals"

TRAIN_TEST_SPLIT = f"SELECT row_id, match_id, team, goals, split FROM ({SPLIT_ROWS})"

STANDARDIZE_FEATURES = (
    f"SELECT {_SCALED_COLUMNS} FROM ({with_scaled_features(SPLIT_ROWS)})"
)

STANDARDIZE_EACH_SPLIT = f"SELECT {_SCALED_COLUMNS} FROM ({with_scaled_features(SPLIT_ROWS, 'OVER (PARTITION BY split)')})"

STRATIFIED_FOLDS = f"""
SELECT row_id, goals, split, {fold(10)} AS knn_fold, if(split = 'train', {fold(3, "split, goals")}, NULL) AS forest_fold
FROM ({SPLIT_ROWS})
"""
