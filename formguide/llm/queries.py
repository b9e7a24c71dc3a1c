"""Predefined queries built on the text operators. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formguide.llm.byte_pairs import decode_documents, encode_documents, read_vocabulary
from formguide.llm.decontamination import find_contamination
from formguide.llm.extraction import extract_main_text
from formguide.llm.language import fit_dictionaries, identify_languages
from formguide.llm.lexical_search import LexicalIndex
from formguide.llm.manifest import Manifest
from formguide.llm.packing import pack_documents
from formguide.llm.pii import BASE_KINDS, find_personal_data
from formguide.llm.quality import assess_quality
from formguide.llm.simhash import group_near_duplicates
from formguide.llm.tables import read_text_table
from formguide.llm.toxicity import fit_toxicity, sample_labelled_texts, score_toxicity

TOXICITY_THRESHOLD = 0.7
RESULTS_PER_ITEM = 50


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts = extract_main_text(read_text_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and a checksum of its token ids."""
    chunks = pack_documents(read_text_table(spark, data_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training.

    ``score`` is the margin over the second-best language. Low-margin predictions are marked
    ``rejected`` and have ``language`` set to 'und'.
    """
    documents = read_text_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    return identify_languages(
        documents, fit_dictionaries(documents.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("best_language").alias("lang_pred"),
        F.col("margin").alias("score"),
        (F.col("language") != F.col("best_language")).alias("rejected"),
        "language",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with counts and a digest of the base spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return find_personal_data(read_text_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark item, if any, each document contains, either verbatim or with substituted values."""
    documents, benchmark = (
        read_text_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_text_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, its perplexity, and whether it passes the quality filters."""
    return assess_quality(read_text_table(spark, data_dir, "documents")).drop(
        "lang", "text_hash"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label, holding out a third of the labels from training."""
    documents, labels = (
        read_text_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    held_out = _in_fold(1, 3)
    scores = score_toxicity(
        documents,
        fit_toxicity(sample_labelled_texts(documents, labels.filter(~held_out))),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle manifest entry and whether its inclusion proof verifies against the root.

    To test tamper detection, one in seven documents has ``n_chars`` incremented and must fail verification.
    """
    documents = read_text_table(spark, data_dir, "documents")
    tampered_n_chars = F.col("n_chars").cast("decimal(20, 0)") + F.when(
        _in_fold(0, 7), 1
    ).otherwise(0)
    results = Manifest.build(documents).verify(
        documents.withColumn("n_chars", tampered_n_chars)
    )
    siblings = F.array_join(
        F.transform("proof", lambda step: F.concat(step["left"], step["right"])), ""
    )
    proof_digest = F.sha2(siblings, 256).alias("proof_sha256")
    return results.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    vocabulary = read_vocabulary(spark)
    encoded = encode_documents(
        read_text_table(spark, data_dir, "documents"), vocabulary
    )
    return decode_documents(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top BM25 matches for each benchmark item, with their ranks and scores."""
    documents, benchmark = (
        read_text_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return LexicalIndex.build(documents, workload=benchmark).search(
        benchmark, RESULTS_PER_ITEM
    )
