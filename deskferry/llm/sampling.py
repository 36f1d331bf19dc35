"""Budget-limited sampling of labelled rows for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deskferry.operators.joins import lookup_join
from deskferry.operators.ordering import DistributedWindow, sum_preceding
from deskferry.scratch import materialize, materialize_with_metrics


def sample_per_label(df: DataFrame, budget: int) -> DataFrame:
    """Return a sample stratified by ``label``, splitting the ``cost`` budget equally between labels.

    Rows are taken in ``doc_id`` hash order until the label's budget is reached. The last row may exceed the
    budget, but a row that exceeds it on its own is never sampled. A label within its budget keeps all of its
    rows. Duplicate ids count once, with their highest label. ``weight`` is the number of input rows that each
    sampled row represents. Rows are downsampled before sorting.
    """
    df = materialize(
        df.groupBy("doc_id").agg(expr("max(label) AS label"), expr("max(cost) AS cost"))
    )
    totals_df = df.groupBy("label").agg(
        expr("sum(cost) AS total"), expr("count(1) AS members")
    )
    totals_df, metrics = materialize_with_metrics(
        materialize, totals_df, labels="count(1)"
    )
    label_budget = budget / max(metrics["labels"], 1)
    uniform_hash = expr("xxhash64(doc_id) / pow(2, 64) + 0.5")
    hashed_df = lookup_join(df, "doc_id", {"label": totals_df}).withColumn(
        "draw", uniform_hash
    )
    # Keep a few dozen rows even when one row can use up the label's budget, so the label isn't dropped by chance.
    downsampled_df = hashed_df.where(
        f"draw * total <= {2 * label_budget} OR draw * members <= 32"
    ).where(f"cost <= {max(label_budget, 1)}")
    window = DistributedWindow.of(
        downsampled_df, ["label"], ["draw", "doc_id"]
    ).with_columns(spent=sum_preceding("cost"))
    sample_df = materialize(window.rows().where(f"spent < {label_budget}"))
    with_counts_df = lookup_join(
        sample_df, "doc_id", {"label": materialize(sample_df.groupBy("label").count())}
    )
    return with_counts_df.selectExpr("doc_id", "label", "members / count AS weight")
