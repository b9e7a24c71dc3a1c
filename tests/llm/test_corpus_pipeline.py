"""Corpus pipeline tests in which each stage consumes the previous stage's output. Input texts are synthetic."""

import os
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from formguide.llm.packing import DEFAULT_TOKENIZER
from formguide.sources.scratch import materialize
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.samples import prose, table

COLUMNS = {
    "doc_id": "int64",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "int64",
}
BENCHMARK_ITEM = prose(30, 900)


def write_tables(spark, data_dir, rows):
    table(spark, [(1, BENCHMARK_ITEM)], item_id="int64", text="string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    docs_df = table(
        spark,
        [(doc_id, text, "aa", None, len(text or "")) for doc_id, text in rows],
        **COLUMNS,
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    return docs_df


def test_each_stage_drops_or_modifies_only_targeted_rows(spark, tmp_path):
    clean = [
        *((seed, prose(120, seed)) for seed in range(30)),
        (None, prose(120, 30)),
        (31, prose(20_000, 31)),
    ]
    low_quality = [
        (40, None),
        (41, ""),
        (42, "spam " * 50),
        (43, prose(100, 43).replace(" ", "### ")),
    ]
    duplicates = [clean[0], (50, clean[1][1]), (51, clean[-1][1] + " ka")]
    contaminated = [(60, f"{prose(100, 60)} {BENCHMARK_ITEM}")]
    with_pii, redacted = (
        [(70, f"{prose(100, 70)} {address}")]
        for address in ("ann@mail.example", "[EMAIL]")
    )
    docs_df = input_df = write_tables(
        spark, tmp_path, clean + with_pii + contaminated + duplicates + low_quality
    )
    retained_by_stage = [
        with_pii + contaminated + duplicates,
        with_pii + contaminated,
        with_pii,
        redacted,
    ]
    for (_, stage), retained in zip(
        corpus_pipeline.STAGES[:-1], retained_by_stage, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        assert_same_rows(
            docs_df.select("doc_id", "text", "n_chars"),
            [(*row, len(row[1])) for row in clean + retained],
        )

    chunks = collect_tuples(
        corpus_pipeline.pack(spark, docs_df, str(tmp_path)), "doc_id", "start", "ids"
    )
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    for doc_id, text in clean + redacted:
        token_ids = np.frombuffer(
            b"".join(ids for chunk_doc_id, _, ids in chunks if chunk_doc_id == doc_id),
            "<u4",
        )
        assert tokenizer.decode(token_ids[:-1].tolist()) == text


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
