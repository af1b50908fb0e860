"""Streaming services for new customers: cluster assignment and online centroid updates."""

import math

from pyspark.sql import DataFrame

from tillmark.models.clusterings import KMeansModel
from tillmark.models.moving_centres import STATE_SCHEMA, MovingCentres
from tillmark.models.store import save_clusterings
from tillmark.operators.segments import with_advice
from tillmark.sources.running_table import RunningTable
from tillmark.sources.storage import Output
from tillmark.streaming.service import Service, create_append_service

HALF_LIFE = 100_000
PRIOR_WEIGHT = 1000


def advise_new_customers(
    customers_df: DataFrame, model: KMeansModel, playbook_df: DataFrame, output: Output
) -> Service:
    """Predict each customer's cluster with a fixed model and append it, with its advice, to `customer_advice`."""
    predictions_df = model.predict(customers_df).select("prospect_id", "cluster")
    return create_append_service(
        "customer_advice",
        output,
        with_advice(predictions_df, playbook_df, model.labels),
    )


def update_centres_online(
    customers_df: DataFrame,
    initial_model: KMeansModel,
    output: Output,
    half_life: float = HALF_LIFE,
    prior_weight: float = PRIOR_WEIGHT,
    max_pull: float = math.inf,
) -> Service:
    """Update a saved k-means model's centroids from a customer stream, storing state in `adapting_centres`.

    Each initial centroid has the weight of `prior_weight` customers, and all weights halve every `half_life`
    arrivals. `max_pull` caps a customer's influence at that of a point that many standard deviations away, so
    data entry errors cannot distort a centroid. The model is written to `saved_models` after each micro-batch.
    """
    if min(half_life, prior_weight, max_pull) <= 0:
        raise ValueError("half_life, prior_weight and max_pull must be positive")
    state_table = RunningTable(
        output.spark, output.path("adapting_centres"), STATE_SCHEMA
    )

    def load_centres() -> MovingCentres:
        return MovingCentres.resume(initial_model, state_table.read(), prior_weight)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        centres = load_centres()
        if not state_table.has(batch_id):
            centres = centres.after(batch_df, half_life, max_pull)
            state_table.replace(batch_id, centres.state(output.spark))
        save_clusterings(output, {"KMeans": centres.model})

    writer = customers_df.writeStream.foreachBatch(process_batch)
    return Service(
        "adapting_centres",
        output,
        writer,
        lambda: load_centres().report(output.spark, initial_model),
    )
