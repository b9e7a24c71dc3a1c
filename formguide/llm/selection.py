"""Filtering documents by an operator's results without shuffling most of the texts.

Results identify a document by ``doc_id`` and ``text_hash``, which also distinguishes rows with null
or duplicate ids. All document columns are preserved, regardless of their names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formguide.llm.tables import sanitize_text
from formguide.operators.joins import lookup_join, split_by_bitmap

_KEYS = ("doc_id", "text_hash")


def text_hash() -> Column:
    """Return the hash of ``text`` used as a join key. Null is hashed as the empty string."""
    return F.xxhash64(sanitize_text()).alias("text_hash")


def exclude_documents(documents: DataFrame, document_keys: DataFrame) -> DataFrame:
    """Return the documents not listed in ``document_keys``, which must be materialized.

    Only documents that match a fixed-size bitmap of the listed ids are shuffled.
    """
    candidates, unmatched = split_by_bitmap(
        _wrap_with_keys(documents), document_keys, "doc_id"
    )
    return (
        lookup_join(
            candidates,
            document_keys.select(*_KEYS),
            _KEYS,
            "left_anti",
            match_nulls=True,
        )
        .union(unmatched)
        .select("row.*")
    )


def deduplicate_listed_documents(
    documents: DataFrame, document_keys: DataFrame
) -> DataFrame:
    """Return one row per document in ``document_keys``, choosing the row with the smallest hash."""
    candidates, _ = split_by_bitmap(_wrap_with_keys(documents), document_keys, "doc_id")
    matched = lookup_join(
        candidates, document_keys.select(*_KEYS), _KEYS, "left_semi", match_nulls=True
    )
    return (
        matched.groupBy(*_KEYS)
        .agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
        .select("row.*")
    )


def _wrap_with_keys(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("long"), text_hash(), F.struct("*").alias("row")
    )
