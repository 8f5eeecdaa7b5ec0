"""Predict node labels from the types and directions of incident edges."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.operators.adjacency import adjacency
from graphdigest.runtime.staging import keep


def edge_roles(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node_id``, its first label as ``true_label``, and its direction-prefixed edge types as ``roles``."""
    hops_by_node = adjacency(edges).groupBy("node_id")
    roles = hops_by_node.agg(
        F.expr("collect_set(concat(IF(is_forward, 'out:', 'in:'), edge_type)) AS roles")
    )
    return nodes.join(roles, "node_id", "left").selectExpr(
        "node_id",
        "get(labels, 0) AS true_label",
        "coalesce(roles, array('isolated')) AS roles",
    )


def predict_labels(nodes: DataFrame, edges: DataFrame, folds: int = 5) -> DataFrame:
    """Return ``predicted_label`` for unlabelled nodes and for a holdout set of nodes with ids divisible by ``folds``.

    A Bernoulli naive Bayes model is trained on the roles of the remaining nodes. Fitting is a single pass of exact
    counts, so the result is independent of partitioning, and the model size depends only on the catalog.
    """
    examples = keep(edge_roles(nodes, edges))
    is_training = f"true_label IS NOT NULL AND node_id % {folds} != 0"
    training_set = examples.where(is_training)
    prediction_set = examples.where(f"NOT ({is_training})")
    labels, roles = (
        training_set.selectExpr("true_label", "explode(roles) AS role")
        .selectExpr(
            "sort_array(collect_set(true_label))", "sort_array(collect_set(role))"
        )
        .first()
    )
    if not labels:
        return prediction_set.selectExpr(
            "node_id", "true_label", "string(NULL) AS predicted_label"
        )

    vectorizer = CountVectorizerModel.from_vocabulary(
        roles, inputCol="roles", outputCol="features", binary=True
    )
    label_array = F.lit(labels)
    indexed = training_set.withColumn(
        "label", F.array_position(label_array, F.col("true_label")) - 1
    )
    model = NaiveBayes(modelType="bernoulli").fit(vectorizer.transform(indexed))
    predicted_label = F.get(label_array, F.expr("int(prediction)")).alias(
        "predicted_label"
    )
    return model.transform(vectorizer.transform(prediction_set)).select(
        "node_id", "true_label", predicted_label
    )
