"""Tests for atomic table writes and string round trips through the file formats."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from formguide.schemas import INT, STRING, schema
from formguide.sources import scratch, views
from formguide.sources.formats import CSV_WITH_HEADER, CSV_WITHOUT_HEADER
from formguide.sources.inputs import create_small_dataframe
from tests.compare import assert_same_rows, collect_tuples
from tests.stops import run_with_write_failure

SCHEMA = schema(name=STRING, number=INT)


@pytest.fixture
def table(store):
    return store.table("things", SCHEMA, key=("name",))


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(spark, values, SCHEMA)


def test_unwritten_table_is_empty_and_empty_append_is_noop(table, rows):
    table.append(rows())
    assert table.read().schema == SCHEMA and table.read().isEmpty()
    assert not Path(table.folder).exists()


def test_read_snapshot_is_isolated_from_later_writes(table, rows):
    table.append(rows(("a", 1)))
    table.append(rows(("a", 1)))
    snapshot_df = table.read()
    table.replace(rows(("b", 2)))
    assert collect_tuples(snapshot_df) == [("a", 1), ("a", 1)]
    assert collect_tuples(table.read()) == [("b", 2)]
    assert [Path(path).name[:15] for path in table.superseded()] == [
        "00000001-append",
        "00000002-append",
    ]


@pytest.mark.parametrize("sift_after", [0, 100])
def test_upsert_replaces_all_rows_with_matching_key(table, rows, sift_after):
    table = replace(table, sift_after=sift_after)
    table.replace(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    table.upsert(
        rows(("a", 6), (None, 7), ("d", 8), ("d", 8)), delete=rows(("b", 0), ("a", 0))
    )
    table.append(rows(("b", 9)))
    assert_same_rows(
        table.read(), [("a", 6), (None, 7), ("b", 9), ("c", 4), ("d", 8), ("d", 8)]
    )


@pytest.mark.parametrize("write", ["replace", "append", "upsert"])
def test_partial_write_failure_leaves_table_unchanged(spark, table, rows, write):
    table.replace(rows(("a", 1)))
    failing_df = spark.range(0, 4, 1, 1).selectExpr(
        "'a' AS name", "if(id < 3, int(id), raise_error('stop')) AS number"
    )
    with pytest.raises(Exception, match="stop"):
        getattr(table, write)(failing_df)
    assert collect_tuples(table.read()) == [("a", 1)]
    table.append(rows(("b", 2)))
    assert collect_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_tagged_write_is_idempotent_after_compaction(table, rows):
    table = replace(table, compact_after=2)
    for batch_id in (1, 2, 2, 3, 1):
        table.append(rows(("a", batch_id)), tag=f"batch_{batch_id}")
    assert collect_tuples(table.read()) == [("a", 1), ("a", 2), ("a", 3)]
    assert len(table.locations()) == 1


def test_working_copy_does_not_modify_source(spark, table, rows, tmp_path):
    source_path = str(tmp_path / "source")
    rows(("a", 1), ("b", 2)).write.parquet(source_path)
    table.start_from(source_path).upsert(rows(("a", 3)))
    assert collect_tuples(table.start_from(source_path).read()) == [("a", 3), ("b", 2)]
    assert table.superseded() == []
    assert collect_tuples(spark.read.parquet(source_path)) == [("a", 1), ("b", 2)]


def test_write_rejects_mismatched_column_type(table, rows):
    with pytest.raises(TypeError, match="number"):
        table.replace(rows(("a", 1)).withColumn("number", F.lit(1.5)))


@pytest.mark.parametrize(
    "file_format", [CSV_WITH_HEADER, CSV_WITHOUT_HEADER], ids=["header", "no_header"]
)
def test_csv_round_trip_preserves_strings(table, rows, file_format):
    names = [
        "",
        " a ",
        "a,b",
        '"',
        '""',
        'a "b"',
        "a\nb",
        "a\r\nb\r",
        "\\",
        '\\"',
        "#a",
        "null",
        "name",
        "Ясень 🌲",
    ]
    expected = [(name, 1) for name in [*names, None]]
    assert_same_rows(
        replace(table, file_format=file_format).replace(rows(*expected).coalesce(1)),
        expected,
    )


def test_materialize_writes_to_checkpoint_directory(spark, rows):
    files = scratch.materialize(rows(("a", 1))).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_catalog_view_reflects_each_committed_write(spark, table, rows):
    table = replace(table, after_write=views.refresh_views)
    for _ in range(2):
        views.register_view(table, "default.things")
    writes = [
        lambda: table.replace(rows(("a", 1), ("b", 2), (None, 3))),
        lambda: table.append(rows(("a", 4))),
        lambda: table.upsert(rows((None, 5)), delete=rows(("a", 0))),
        lambda: table.append(rows(("a", 6))),
        lambda: run_with_write_failure(1, table.replace, rows(("c", 7))),
        lambda: table.replace(rows()),
    ]
    for write, expected_total in zip(writes, (6, 10, 7, 13, 13, None), strict=True):
        write()
        assert spark.sql("SELECT sum(number) FROM things").first()[0] == expected_total


def test_derived_table_reflects_source_appends_and_overwrites(store, table, rows):
    def sync_and_collect_names():
        return collect_tuples(
            store.table("names", schema(name=STRING)).follow(
                table, lambda df: df.select("name")
            )
        )

    assert sync_and_collect_names() == []
    table.append(rows(("a", 1)))
    table.append(rows(("b", 2)))
    assert sync_and_collect_names() == sync_and_collect_names() == [("a",), ("b",)]
    table.replace(rows(("c", 3)))
    assert sync_and_collect_names() == [("c",)]


def test_materialized_steps_clean_up_intermediate_results(spark):
    def step(df):
        output_counts.append(
            len(list(Path(scratch.get_shared_folder(spark)).rglob("_SUCCESS")))
        )
        return scratch.materialize(df).selectExpr("id + 1 AS id")

    output_counts = []
    result_df = scratch.apply_materialized_steps(spark.range(3), [step] * 4)
    assert collect_tuples(step(result_df)) == [(5,), (6,), (7,)]
    assert [count - output_counts[0] for count in output_counts] == [0, 1, 1, 1, 1]
