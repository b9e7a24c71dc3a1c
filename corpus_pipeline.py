"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last preserve the document schema and pass extra columns through unchanged,
regardless of name. No stage truncates long texts, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formguide.llm.decontamination import drop_contaminated
from formguide.llm.packing import pack_documents
from formguide.llm.pii import redact_personal_data
from formguide.llm.quality import drop_low_quality
from formguide.llm.simhash import drop_near_duplicates
from formguide.llm.tables import read_text_table
from formguide.sources.scratch import apply_materialized_steps


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules.

    Null and empty texts are dropped. Rows are evaluated on their text regardless of id, so duplicates
    get the same result. A null language has its own perplexity bands, and band bounds are inclusive.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id (nulls last) in each group of near duplicates.

    Exact duplicates collapse to one row, and ties on id are broken by a hash. Null and
    empty texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table.

    Null and empty texts are kept, and an empty benchmark drops nothing. Rows are evaluated on their
    text regardless of id, so duplicates get the same result. Coverage exactly at a threshold is a match.
    """
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``.

    Null text stays null with a null ``n_chars``, and empty text stays empty. Duplicate rows and
    null ids are kept. Overlapping spans are merged into one placeholder.
    """
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ids and assign each a position in a training sequence.

    Null or empty text yields only the end token. All rows are packed, including duplicates and null
    ids, and chunks of equal length are ordered by id. Only the id and text columns are read.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents table.

    Each stage's output is materialized to the shared directory and released once the next is written.
    """
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return apply_materialized_steps(read_text_table(spark, sf_dir, "documents"), steps)
