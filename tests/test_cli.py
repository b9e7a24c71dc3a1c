"""End-to-end tests that run CLI commands in sequence against one store, as a scheduler would."""

import pytest

from formguide.cli import main
from formguide.session import DEFAULT_SPARK_CONF
from tests.compare import collect_tuples


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        main([*args, "--output", output_path])
        return spark.read.parquet(output_path)

    yield run_command
    for key in DEFAULT_SPARK_CONF:
        spark.conf.unset(key)


def test_pipeline_produces_forecasts_and_scores_from_raw_pages(
    run, store, small_tables
):
    store_args = "--store", store.folder
    summary_df = run(
        "ingest",
        *store_args,
        "--start-from",
        small_tables,
        "--pages",
        f"{small_tables}/raw_pages.parquet",
    )
    stored_count = collect_tuples(
        run("sql", *store_args, "SELECT count(*) AS n FROM match_history")
    )
    assert (
        collect_tuples(summary_df.filter("action = 'appended'"), "rows_after")
        == stored_count
    )
    assert not run("features", *store_args).isEmpty()
    assert collect_tuples(run("train", *store_args, "--trees", "5"), "split") == [
        ("test",),
        ("train",),
    ]
    forecast_df = run(
        "forecast",
        *store_args,
        "--trees",
        "5",
        "--fixtures",
        f"{small_tables}/upcoming_fixtures.parquet",
    )
    assert not forecast_df.dropna().isEmpty()
    models = run("save-models", *store_args, "--trees", "5").first()
    rows_path = f"{small_tables}/training_rows.parquet"
    scores_df = run(
        "score", *store_args, "--model", models.knn, "--source", rows_path
    ).filter("status = 'scored'")
    probabilities_df = run("chances", "--model", models.forest, "--rows", rows_path)
    assert collect_tuples(
        probabilities_df.filter("goal_count = 1"), "row_id"
    ) == collect_tuples(scores_df.dropna(subset="knn_goal_pred"), "row_id")
    assert (
        not scores_df.isEmpty()
        and dict(collect_tuples(run("link", *store_args)))["linked"] > 0
    )


def test_new_payload_field_is_queryable_by_name(run, store, small_tables):
    new_field = run(
        "type-fields",
        "--store",
        store.folder,
        "--pages",
        f"{small_tables}/raw_pages.parquet",
    ).first()
    statement = (
        f"SELECT count({new_field.column_name}) AS n FROM typed_{new_field.table_name}"
    )
    assert run("sql", "--store", store.folder, statement).first().n > 0


def test_aborted_ingest_exits_with_error(run, store, small_tables):
    with pytest.raises(SystemExit, match="table_history_problems"):
        run(
            "ingest",
            "--store",
            store.folder,
            "--pages",
            f"{small_tables}/raw_pages.parquet",
            "--seasons",
            "1999",
        )


def test_streaming_output_matches_batch_query(run, store, small_tables):
    streamed_df = run(
        "stream",
        "team-form",
        "--store",
        store.folder,
        "--source",
        f"{small_tables}/match_history.parquet",
    )
    batch_df = run("query", "current_team_form", "--data", small_tables)
    assert collect_tuples(streamed_df, "team", "goals_lag_2") == collect_tuples(
        batch_df, "team", "goals_lag_2"
    )
