"""BM25-ranked corpus search using an inverted index and MaxScore pruning with term-pair upper bounds.

The index is partitioned by document: each batch of the corpus is indexed as a segment within its input
partition, so the build shuffles no text and posting lists stay bounded even for the most frequent term.
Term weights and length normalisation use corpus-wide statistics. A search joins query terms to their
posting lists, scores a block of queries against a few segments per task, and merges the per-task top-k.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from formguide.llm.batches import rebatch_by_text_size
from formguide.llm.max_score import (
    HIT_SCHEMA,
    PAIR_SCHEMA,
    intersect_segment,
    search_segments,
)
from formguide.llm.postings import (
    TERM_PATTERN,
    BM25Params,
    build_inverted_index,
    count_terms,
)
from formguide.llm.tables import select_id_and_text, sanitize_text
from formguide.operators.joins import lookup_join, split_by_bitmap
from formguide.operators.ordering import (
    top_n_per_group,
    with_lookahead_columns,
    with_row_number,
)
from formguide.sources import folders
from formguide.sources.scratch import materialize

SEGMENT_BYTES = 12 * 2**20
# Approximate number of queries and maximum number of segments per search task.
QUERIES_PER_BLOCK = 1000
SEGMENTS_PER_TASK = 4

# Pair each query term with this many of the next more frequent terms, since a segment may lack the adjacent one.
_MAX_PAIR_DISTANCE = 2
_INDEX_TABLES = ("documents", "postings", "pairs")
_SEGMENT_SCHEMA = "segment BIGINT, term STRING, df INT, top INT, slots ARRAY<INT>, impacts ARRAY<INT>, doc_ids ARRAY<BIGINT>"
_ROWS_PER_BATCH = 50_000


@dataclass(frozen=True)
class LexicalIndex:
    """A segmented inverted index. ``size`` is the number of documents with at least one term.

    For each segment, ``documents`` holds the document ids, ``postings`` holds each term's posting list
    and maximum impact, and ``pairs`` holds selected term-pair intersections and their maximum joint score.
    """

    size: int
    documents: DataFrame
    postings: DataFrame
    pairs: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        workload: DataFrame,
        bm25_params: BM25Params = BM25Params(),
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "LexicalIndex":
        """Build an index of all terms in ``documents``, which has ``doc_id`` and ``text`` columns.

        ``workload`` holds representative queries in the schema :meth:`search` expects. It only determines
        which term pairs are precomputed, and so how much can be pruned; results are exact for any query.

        Terms are matches of ``TERM_PATTERN``, with ASCII letters lowercased. Texts are never truncated.
        A null or empty text has no terms and does not count as a document. All other rows count,
        including duplicates and rows with a null id. Extra columns in either input are ignored
        regardless of name, and either input may be empty.
        """
        texts = select_id_and_text(documents)
        num_docs, total_terms = _corpus_totals(texts)
        segments = materialize(
            _build_segments(texts, bm25_params, (num_docs, total_terms), segment_bytes)
        )
        postings = segments.where(F.isnotnull("term")).drop("doc_ids")
        segment_docs = materialize(
            segments.where(F.isnull("term")).select("segment", "doc_ids")
        )
        segment_docs = materialize(
            with_row_number(segment_docs, [], ["segment"], "number")
        )
        return cls(
            num_docs,
            segment_docs,
            postings,
            materialize(
                _build_intersections(postings, num_docs, _query_terms(workload))
            ),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        queries_per_block: int = QUERIES_PER_BLOCK,
        segments_per_task: int = SEGMENTS_PER_TASK,
    ) -> DataFrame:
        """Return the ``rank``, ``doc_id`` and ``score`` of the top ``k`` documents per query (``item_id``, ``text``).

        A score is the sum of weight * impact over the query's distinct terms; only positive scores are returned.
        Ties are broken by ``doc_id``, nulls first. Rows sharing an ``item_id``, which may be null,
        form one query. A null or empty text, or an empty index, yields no hits.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, got {k}")
        terms = _query_terms(queries)
        num_blocks = (
            ceil(terms.select("item_id").distinct().count() / queries_per_block) or 1
        )
        num_segments = self.documents.count()
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        num_shards = max(
            ceil(num_segments / segments_per_task),
            min(num_segments, ceil(parallelism / num_blocks)),
            1,
        )
        term_queries = terms.groupBy(
            "term",
            F.pmod(F.xxhash64("item_id"), F.lit(num_blocks)).cast("int").alias("block"),
        )
        term_queries = materialize(
            term_queries.agg(F.collect_list(F.struct("item_id")).alias("askers"))
        )

        weighted = materialize(
            lookup_join(
                term_queries,
                _compute_term_weights(self.postings, self.size, term_queries),
                ["term"],
                "inner",
            )
        )
        term_postings = lookup_join(
            split_by_bitmap(self.postings, weighted, "term")[0],
            weighted,
            ["term"],
            "inner",
        ).drop("df")
        block_terms = term_queries.select("term", "block")
        pair_bounds = self.pairs.withColumn(
            "kth", F.zeroifnull(F.get("scores", k - 1))
        ).drop("slots", "scores")
        pair_bounds = lookup_join(pair_bounds, block_terms, ["term"], "inner")
        pair_bounds = lookup_join(
            pair_bounds,
            block_terms.withColumnRenamed("term", "other"),
            ["other", "block"],
            "left_semi",
        )
        segment_docs = self.documents.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        rows = term_postings.unionByName(pair_bounds, True).unionByName(
            segment_docs.drop("number"), True
        )

        def search_partition(partition: pa.Table) -> pa.Table:
            return search_segments(partition, k)

        rows = lookup_join(
            rows, self.documents.select("segment", "number"), ["segment"], "inner"
        )
        partition_id = (
            F.col("block") * num_shards + F.col("number") % num_shards
        ).cast("int")
        partitions = (
            rows.withColumn("part", partition_id)
            .drop("number")
            .repartitionById(num_blocks * num_shards, "part")
            .groupBy("part")
        )
        hits = partitions.applyInArrow(search_partition, from_arrow_schema(HIT_SCHEMA))
        ranked = top_n_per_group(
            hits, ["item_id"], [F.desc("score"), "doc_id"], k, "rank"
        )
        return ranked.select("item_id", "rank", "doc_id", "score")

    def save(self, path: str) -> None:
        """Write the index to a new directory. ``size.txt`` is written last as the completion marker."""
        for table_name in _INDEX_TABLES:
            getattr(self, table_name).write.parquet(f"{path}/{table_name}")
        folders.write_text(
            self.postings.sparkSession, f"{path}/size.txt", str(self.size)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LexicalIndex":
        """Load an index written by :meth:`save`."""
        num_docs = int(folders.read_text(spark, f"{path}/size.txt"))
        return cls(
            num_docs,
            *(
                spark.read.parquet(f"{path}/{table_name}")
                for table_name in _INDEX_TABLES
            ),
        )


def _corpus_totals(texts: DataFrame) -> tuple[int, int]:
    """Return the number of documents with at least one term and the total term count."""

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"terms": count_terms(batch["text"])})
            for batch in rebatch_by_text_size(batches)
        )

    counts = texts.select("text").mapInArrow(count_batch_terms, "terms BIGINT")
    num_docs, total_terms = counts.agg(
        F.count_if(F.col("terms") > 0), F.sum("terms")
    ).first()
    return num_docs, total_terms or 0


def _build_segments(
    texts: DataFrame,
    bm25_params: BM25Params,
    totals: tuple[int, int],
    segment_bytes: int,
) -> DataFrame:
    """Index each batch of ``texts`` as a segment: one row of ascending ``doc_ids`` plus one row per term."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, batch in enumerate(
            rebatch_by_text_size(batches, size=segment_bytes), first_segment_id
        ):
            batch = batch.sort_by("doc_id", null_placement="at_start")
            postings = pa.table(
                build_inverted_index(batch["text"], bm25_params, *totals)
            )
            segment_docs = pa.table(
                {"doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])}
            )
            rows = pa.concat_tables([postings, segment_docs], promote_options="default")
            yield from rows.add_column(
                0, "segment", [np.full(len(rows), segment_id)]
            ).to_batches(_ROWS_PER_BATCH)

    return texts.mapInArrow(index_partition, _SEGMENT_SCHEMA)


def _query_terms(queries: DataFrame) -> DataFrame:
    """Tokenize ``queries`` into distinct (``item_id``, ``term``) rows."""
    lowered = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    terms = F.array_distinct(
        F.regexp_extract_all(lowered, F.lit(f"{TERM_PATTERN}+"), 0)
    )
    return materialize(
        queries.select(
            F.col("item_id").cast("long"), F.explode(terms).alias("term")
        ).distinct()
    )


def _compute_term_weights(
    postings: DataFrame, num_docs: int, query_terms: DataFrame
) -> DataFrame:
    """Compute the IDF ``weight`` of each query term, dropping unindexed terms and those without a positive weight."""
    doc_freqs = (
        split_by_bitmap(postings.select("term", "df"), query_terms, "term")[0]
        .groupBy("term")
        .agg(F.sum("df").alias("df"))
    )
    weight = F.floor(1000 * F.log(float(2 * num_docs + 2) / (2 * F.col("df") + 1)))
    return (
        doc_freqs.join(query_terms, "term", "left_semi")
        .select("term", weight.alias("weight"))
        .where("weight > 0")
    )


def _neighbouring_term_pairs(weighted_terms: DataFrame) -> DataFrame:
    """Pair each ``term`` with the next few ``other`` terms in any query, in search order (descending weight)."""

    def lead_terms(window: WindowSpec) -> dict[str, Column]:
        return {
            "others": F.array(
                *(
                    F.lead("term", offset + 1).over(window)
                    for offset in range(_MAX_PAIR_DISTANCE)
                )
            )
        }

    ranked = with_row_number(
        weighted_terms, ["item_id"], [F.desc("weight"), "term"], "place"
    )
    paired = with_lookahead_columns(
        ranked, ["item_id"], "place", _MAX_PAIR_DISTANCE, lead_terms
    )
    return paired.select(
        "term", F.explode(F.array_compact("others")).alias("other")
    ).distinct()


def _build_intersections(
    postings: DataFrame, num_docs: int, query_terms: DataFrame
) -> DataFrame:
    """Intersect neighbouring query terms' postings per segment, returning joint scores and their maximum (``top``)."""
    weights = materialize(_compute_term_weights(postings, num_docs, query_terms))
    pairs_by_term = _neighbouring_term_pairs(
        lookup_join(query_terms, weights, ["term"], "inner")
    ).groupBy("term")
    term_lookup = materialize(
        weights.join(
            pairs_by_term.agg(F.collect_list("other").alias("others")), "term", "left"
        )
    )
    term_postings = lookup_join(
        split_by_bitmap(postings, term_lookup, "term")[0],
        term_lookup,
        ["term"],
        "inner",
    )
    return term_postings.groupBy("segment").applyInArrow(
        intersect_segment, from_arrow_schema(PAIR_SCHEMA)
    )
