"""CLI tests in which each command reads an earlier command's output. Documents and modifications are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from formguide.llm.cli import main
from formguide.session import DEFAULT_SPARK_CONF
from tests.compare import collect_tuples

TEXTS = {1: "red fox", 2: "Red, red wine", 3: "grüne 🌲", 4: None}


@pytest.fixture
def run(spark, tmp_path):
    def run_command(name, **options):
        main(
            [
                name,
                *(f"--{option}={value}" for option, value in options.items()),
                f"--output={tmp_path / name}",
            ]
        )
        return spark.read.parquet(str(tmp_path / name))

    yield run_command
    for key in DEFAULT_SPARK_CONF:
        spark.conf.unset(key)


def write_documents(path, texts, id_col="doc_id"):
    rows = [
        {id_col: row_id, "text": text, "lang": "en", "source": "web", "n_chars": 0}
        for row_id, text in texts.items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), path)
    return path


def test_verify_and_compare_detect_modified_documents(run, tmp_path):
    original_path = write_documents(tmp_path / "a", TEXTS)
    modified_path = write_documents(tmp_path / "b", TEXTS | {2: "white wine", 5: "new"})
    [(count, root)] = collect_tuples(
        run("manifest", documents=original_path, manifest=tmp_path / "old")
    )
    verified_df = run(
        "verify", documents=modified_path, manifest=tmp_path / "old"
    ).filter("verified")
    assert count == 4 and collect_tuples(verified_df, "doc_id", "folded_root") == [
        (1, root),
        (3, root),
        (4, root),
    ]
    main(["manifest", f"--documents={modified_path}", f"--manifest={tmp_path / 'new'}"])
    assert collect_tuples(
        run("compare", manifest=tmp_path / "old", newer=tmp_path / "new")
    ) == [(2, 1, 1), (5, 0, 1)]


def test_encode_decode_round_trip(run, tmp_path):
    run("encode", documents=write_documents(tmp_path / "a", TEXTS))
    decoded = collect_tuples(run("decode", ids=tmp_path / "encode"))
    assert decoded == [
        (doc_id, (text or "").encode()) for doc_id, text in TEXTS.items()
    ]


def test_search_uses_saved_index(run, tmp_path):
    options = {
        "index": tmp_path / "saved",
        "queries": write_documents(tmp_path / "asked", {7: "red wine"}, "item_id"),
    }
    assert collect_tuples(
        run("index", documents=write_documents(tmp_path / "a", TEXTS), **options)
    ) == [(3, 1)]
    with pytest.raises(ValueError, match="at least 1"):
        run("search", top=0, **options)
    assert collect_tuples(run("search", **options), "item_id", "rank", "doc_id") == [
        (7, 1, 2),
        (7, 2, 1),
    ]
