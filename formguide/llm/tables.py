"""Text table schemas, and the selection and sampling helpers shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formguide.operators.ordering import with_row_number
from formguide.sources.inputs import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}
MAX_LABELS = 512


def read_text_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a text table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit(""))).alias(column)


def select_id_and_text(documents: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id`` as a BIGINT and ``text`` cleaned by :func:`sanitize_text`, followed by ``extra_cols``."""
    return documents.select(F.col("doc_id").cast("long"), sanitize_text(), *extra_cols)


def top_n_per_label(
    df: DataFrame, label_col: str, order_by: list[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per label by ``order_by``, ranked in ``place``. No task receives a whole label."""
    return with_row_number(df, [label_col], order_by, "place").filter(
        F.col("place") <= n
    )


def sample_per_label(
    examples: DataFrame, label_col: str, max_per_label: int
) -> DataFrame:
    """Sample up to ``max_per_label`` distinct texts per non-null value of ``label_col``, for classifier training.

    The texts with the smallest hashes are selected, so the sample is independent of ids and
    partitioning, and duplicate texts count once. Returns the label column, ``draw`` (the hash) and ``text``.
    """
    hashed = examples.dropna(subset=[label_col, "text"]).select(
        label_col, F.xxhash64("text").alias("draw"), sanitize_text()
    )
    smallest_hashes = top_n_per_label(
        hashed.select(label_col, "draw").distinct(), label_col, ["draw"], max_per_label
    )
    thresholds = (
        smallest_hashes.groupBy(label_col).agg(F.max("draw")).head(MAX_LABELS + 1)
    )
    if len(thresholds) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} values")
    if not thresholds:
        return hashed.limit(0)
    threshold = F.create_map(*(F.lit(value) for pair in thresholds for value in pair))[
        F.col(label_col)
    ]
    return hashed.filter(F.col("draw") <= threshold).distinct()
