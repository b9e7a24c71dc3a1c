"""Jobs that predict upcoming fixtures and compute team ratings for comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.jobs import ingest
from formguide.models import outlook, ratings, rows
from formguide.models.ensemble import GoalModels
from formguide.models.forest import ForestSettings
from formguide.models.scaling import PopulationScaler
from formguide.plans import form, pages, totals
from formguide.schemas import BIGINT, BOOLEAN, DOUBLE, FEATURES, STRING, schema
from formguide.session import run_concurrently
from formguide.sources.scratch import materialize
from formguide.sources.store import Store
from formguide.sources.tables import StoredTable

_PREDICTION_SCHEMA = schema(
    match_id=BIGINT,
    h_a=STRING,
    team=STRING,
    opponent=STRING,
    complete=BOOLEAN,
    goal_pred=DOUBLE,
    knn_goal_pred=DOUBLE,
)


def published_predictions(store: Store) -> StoredTable:
    """Return the table of latest predictions, keyed by match and home/away side."""
    return store.table(
        "published_predictions", _PREDICTION_SCHEMA, key=("match_id", "h_a")
    )


def predict_fixtures(
    fixtures_df: DataFrame,
    training_df: DataFrame,
    store: Store,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit both models on all valid training rows, then upsert and return predictions for upcoming fixtures.

    Teams with incomplete form features, such as new clubs, are published with null predictions.
    """

    def build_features() -> DataFrame:
        team_form_df = form.compute_current_form(
            store.history("match_history").read(), store.history("table_history").read()
        )
        features_df = form.build_upcoming_features(fixtures_df, team_form_df)
        is_complete = rows.is_complete(features_df, FEATURES)
        return materialize(
            features_df.withColumns(
                {"row_id": F.monotonically_increasing_id(), "complete": is_complete}
            )
        )

    model_input_df = rows.model_rows(training_df)
    scaler = PopulationScaler().fit(model_input_df)
    scaled_df = materialize(scaler.transform(model_input_df))
    features_df, models = run_concurrently(
        store.spark, build_features, lambda: GoalModels.fit(scaled_df, settings)
    )
    inference_df = scaler.transform(
        rows.encoded(features_df.filter("complete").select("row_id", *FEATURES))
    )
    predictions_df = models.predict(inference_df).select(
        "row_id", "goal_pred", "knn_goal_pred"
    )
    forecast_df = materialize(
        features_df.join(predictions_df, "row_id", "left").select(
            *_PREDICTION_SCHEMA.names
        )
    )
    published_predictions(store).upsert(forecast_df)
    return forecast_df


def rate_teams(store: Store) -> ratings.Ratings:
    """Fit each team's attack and defence ratings from match history, and report convergence."""
    team_ratings = ratings.rate_teams(
        totals.team_totals(store.history("match_history").read(), ["goals"])
    )
    store.report_figures(
        "rating_fit",
        iterations=team_ratings.iterations,
        converged=team_ratings.converged,
    )
    return team_ratings


def _fit_converged_ratings(store: Store) -> ratings.Ratings:
    team_ratings = rate_teams(store)
    if not team_ratings.converged:
        raise ArithmeticError(
            f"the ratings did not converge in {team_ratings.iterations} sweeps, so no match is priced"
        )
    return team_ratings


def publish_odds(fixtures_df: DataFrame, store: Store) -> DataFrame:
    """Compute odds for upcoming fixtures from team ratings, upsert them by match_id and return them."""
    odds_df = materialize(
        _fit_converged_ratings(store).odds(form.get_latest_announcements(fixtures_df))
    )
    store.table("published_odds", odds_df.schema, key=("match_id",)).upsert(odds_df)
    return odds_df


def update_odds_scorecard(raw_pages_df: DataFrame, store: Store) -> DataFrame:
    """Compute odds for matches that the next load would append, and upsert odds and results into the scorecard.

    Run this before that load. History is not modified, so a match's result cannot leak into its own odds.
    """
    new_matches_df = materialize(
        pages.find_unloaded_matches(raw_pages_df, store.history("match_history").read())
    )
    rosters_df = ingest.extract_rosters(
        pages.get_latest_per_match(raw_pages_df, among=new_matches_df), store
    )
    scorecard_df = materialize(
        outlook.score_predictions(
            _fit_converged_ratings(store).odds(outlook.get_final_scores(rosters_df))
        )
    )
    store.table("odds_scorecard", scorecard_df.schema, key=("match_id",)).upsert(
        scorecard_df
    )
    unscored_count = rosters_df.select("match_id").distinct().count() - F.count("brier")
    store.report(
        "odds_scores",
        scorecard_df.agg(
            F.avg("brier").alias("mean_brier"), unscored_count.alias("unscored_matches")
        ),
    )
    return scorecard_df
