"""From the training table to complete numeric rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formguide.schemas import FEATURES, LABEL

# What a value must meet besides not being null. NaN counts as greater than infinity.
_VALIDITY_TEMPLATES = {"string": "`{0}` != ''", "double": "abs(`{0}`) < double('inf')"}


def _build_presence_checks(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    kinds = dict(rows.dtypes)
    return [
        f"(`{name}` IS NOT NULL AND {_VALIDITY_TEMPLATES.get(kinds[name], 'true').format(name)})"
        for name in columns
    ]


def is_complete(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Whether none of ``columns`` is missing: null, NaN, infinite or the empty string."""
    return F.expr(" AND ".join(_build_presence_checks(rows, columns)))


def has_known_side() -> Column:
    """Whether ``h_a`` says home or away."""
    return F.col("h_a").isin("h", "a")


def fault(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Why a row cannot be used, 'incomplete' or 'bad_side'; null if it can."""
    return F.when(~is_complete(rows, columns), "incomplete").when(
        ~has_known_side(), "bad_side"
    )


def encoded(rows: DataFrame) -> DataFrame:
    """Turn the features of usable rows into doubles, with 1 for home and 0 for away."""
    as_double = {name: f"double({name})" for name in FEATURES} | {
        "h_a": "double(h_a = 'h')"
    }
    return rows.selectExpr(
        *(f"{as_double.get(name, f'`{name}`')} AS `{name}`" for name in rows.columns)
    )


def model_rows(training_rows: DataFrame) -> DataFrame:
    """The complete rows with a known side: their keys, calendar year, numeric features and label."""
    usable = training_rows.filter(
        is_complete(training_rows, training_rows.columns) & has_known_side()
    )
    year = F.format_string("%04d", F.year("short_date")).alias("year")
    return encoded(usable).select(
        "row_id", "match_id", "match_rank", "team", year, *FEATURES, LABEL
    )


def feature_vector() -> Column:
    """The numeric features as one array column named ``features``."""
    return F.expr(f"array({', '.join(FEATURES)}) AS features")


def count_missing_values(rows: DataFrame) -> DataFrame:
    """Per column, how many rows miss it, and how many would be complete but for it."""
    flags = rows.select(
        F.array(
            *(~F.expr(test) for test in _build_presence_checks(rows, rows.columns))
        ).alias("missing")
    )
    # Rows are first counted by their pattern of gaps, of which there are few.
    patterns = flags.groupBy("missing").agg(F.count("*").alias("n"))
    no_gaps = rows.sparkSession.range(1).select(
        F.array_repeat(F.lit(False), len(rows.columns)), F.lit(0)
    )
    n, missing = F.col("n"), F.col("missing")
    return (
        patterns.union(no_gaps)
        .withColumns(
            {
                "column_name": F.lit(rows.columns),
                "gaps": F.size(F.array_remove(missing, False)),
            }
        )
        .select("n", "gaps", F.inline(F.arrays_zip("column_name", "missing")))
        .groupBy("column_name")
        .agg(
            F.sum(n).alias("total_rows"),
            F.sum(n * missing.cast("int")).alias("missing_rows"),
            F.sum(n * (missing & (F.col("gaps") == 1)).cast("int")).alias(
                "only_missing_rows"
            ),
        )
        .withColumn("missing_share", F.try_divide("missing_rows", "total_rows"))
    )
