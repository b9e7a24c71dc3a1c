"""Command-line interface for manifests, tokenization and search over Parquet corpora."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formguide.commands import Arguments, run_command
from formguide.llm.byte_pairs import (
    DEFAULT_RANKS,
    decode_documents,
    encode_documents,
    read_vocabulary,
)
from formguide.llm.lexical_search import LexicalIndex
from formguide.llm.manifest import Manifest


def run_manifest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build and save a Merkle manifest, and return its document count and root hash."""
    manifest = Manifest.build(spark.read.parquet(args.documents))
    manifest.save(args.manifest)
    return manifest.leaves.agg(
        F.count("*").alias("documents"),
        F.lit(manifest.root).cast("string").alias("root"),
    )


def run_verify(spark: SparkSession, args: Arguments) -> DataFrame:
    """Return each document's Merkle proof and whether it verifies against the root of a saved manifest."""
    return Manifest.load(spark, args.manifest).verify(
        spark.read.parquet(args.documents)
    )


def run_compare(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the documents that were removed, added or changed between two saved manifests."""
    return Manifest.load(spark, args.manifest).changes_to(
        Manifest.load(spark, args.newer)
    )


def run_encode(spark: SparkSession, args: Arguments) -> DataFrame:
    """Encode documents as byte-level BPE token ids."""
    return encode_documents(
        spark.read.parquet(args.documents), read_vocabulary(spark, args.ranks)
    )


def run_decode(spark: SparkSession, args: Arguments) -> DataFrame:
    """Decode token ids into bytes."""
    return decode_documents(
        spark.read.parquet(args.ids), read_vocabulary(spark, args.ranks)
    ).drop("ids")


def run_index(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build and save a search index, and return its document and segment counts."""
    index = LexicalIndex.build(
        spark.read.parquet(args.documents), spark.read.parquet(args.queries)
    )
    index.save(args.index)
    return index.documents.agg(
        F.lit(index.size).cast("long").alias("documents"),
        F.count("*").alias("segments"),
    )


def run_search(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rank the documents in a saved index for each query."""
    return LexicalIndex.load(spark, args.index).search(
        spark.read.parquet(args.queries), args.top
    )


# argparse argument definitions for all commands.
_ARGUMENTS = {
    "--documents": {"required": True, "help": "Parquet files of documents"},
    "--manifest": {"required": True, "help": "the folder of a manifest"},
    "--newer": {"required": True, "help": "the folder of a later manifest"},
    "--ranks": {
        "help": f"a tiktoken rank file; by default {DEFAULT_RANKS} in TOKENIZER_DIR"
    },
    "--ids": {
        "required": True,
        "help": "Parquet files with a column ids, as encode writes them",
    },
    "--index": {"required": True, "help": "the folder of an index"},
    "--queries": {
        "required": True,
        "help": "Parquet files of item_id and text; for an index, typical ones",
    },
    "--top": {
        "type": int,
        "default": 10,
        "help": "how many documents to give for each query",
    },
}
_COMMANDS = {
    "manifest": (run_manifest, "--documents", "--manifest"),
    "verify": (run_verify, "--documents", "--manifest"),
    "compare": (run_compare, "--manifest", "--newer"),
    "encode": (run_encode, "--documents", "--ranks"),
    "decode": (run_decode, "--ids", "--ranks"),
    "index": (run_index, "--documents", "--queries", "--index"),
    "search": (run_search, "--index", "--queries", "--top"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, and show or write its result."""
    parser = argparse.ArgumentParser(
        prog="formguide.llm", description="Manifests, token ids and search for corpora."
    )
    run_command(parser, _COMMANDS, _ARGUMENTS, argv)
