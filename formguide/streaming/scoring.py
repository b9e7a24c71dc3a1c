"""Streaming inference on feature rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.models import rows
from formguide.models.pipelines import load_model
from formguide.schemas import BIGINT, DOUBLE, FEATURES, STRING, schema
from formguide.sources.scratch import materialize
from formguide.sources.store import Store
from formguide.streaming.batches import process_available_batches

_SCORES_SCHEMA = schema(
    row_id=BIGINT, match_id=BIGINT, team=STRING, status=STRING, knn_goal_pred=DOUBLE
)


def score_arriving_rows(
    arriving: DataFrame, model_path: str, store: Store
) -> DataFrame:
    """Score each row with a saved k-NN model, append the predictions to a table, and return the table.

    Rows that cannot be scored are retained with a status of 'incomplete' or 'bad_side'.
    """
    model = load_model(store.spark, model_path)
    table = store.table("goal_scores", _SCORES_SCHEMA)

    def score_batch(batch_df: DataFrame, tag: str) -> None:
        status = F.coalesce(rows.fault(batch_df, FEATURES), F.lit("scored"))
        validated_df = materialize(
            batch_df.select(
                "row_id", "match_id", "team", status.alias("status"), *FEATURES
            )
        )
        predictions_df = model.transform(
            validated_df.select("row_id", *FEATURES)
        ).select("row_id", "knn_goal_pred")
        table.append(
            materialize(
                validated_df.drop(*FEATURES).join(predictions_df, "row_id", "left")
            ),
            tag,
        )

    process_available_batches(arriving, store, "goal_scores", score_batch)
    return table.read()
