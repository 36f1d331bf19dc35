"""A random forest trained with Spark ML and compiled to a SQL expression usable anywhere in a query."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Matches a split or a leaf in the model's ``toDebugString``, which lists each tree in preorder.
_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<value>\S+)"
)


def _subtree_to_sql(nodes: Iterator[re.Match], feature_names: Sequence[str]) -> str:
    node = next(nodes)
    if node["value"]:
        return f"{node['value']}D"
    condition = (
        f"features.`{feature_names[int(node['feature'])]}` <= {node['threshold']}D"
    )
    return f"IF({condition}, {_subtree_to_sql(nodes, feature_names)}, {_subtree_to_sql(nodes, feature_names)})"


@dataclass(frozen=True)
class Forest:
    """A compiled forest. ``sql`` scores a ``features`` struct as the mean positive rate of the leaves it reaches."""

    sql: str

    @classmethod
    def compile(
        cls, model: RandomForestRegressionModel, feature_names: Sequence[str]
    ) -> Forest:
        nodes = _NODE_PATTERN.finditer(model.toDebugString)
        trees = [_subtree_to_sql(nodes, feature_names) for _ in model.treeWeights]
        return cls(f"({' + '.join(trees)}) / {len(trees)}")

    def score(self) -> Column:
        """Score the ``features`` struct column."""
        # The lambda forces interpreted evaluation; generated code for the trees would exceed the JVM method size limit.
        return expr(f"transform(array(features), features -> {self.sql})[0]")

    def score_each(self, column: str) -> Column:
        """Score each element of an array of feature structs."""
        return expr(f"transform(`{column}`, features -> {self.sql})")


def fit_forest(
    examples: DataFrame, trees: int, depth: int, seed: int
) -> RandomForestRegressionModel:
    """Train a forest to predict the boolean ``truth`` label from a struct of numeric ``features``.

    For 0/1 labels the variance is half the Gini impurity, so the regression trees are equivalent to
    classification trees whose leaves predict their fraction of positive examples.
    """
    feature_names = examples.schema["features"].dataType.names
    flattened = examples.selectExpr("features.*", "double(truth) AS label")
    assembled = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(flattened)
    regressor = RandomForestRegressor(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=3, seed=seed
    )
    return regressor.setFeatureSubsetStrategy("0.5").setMaxBins(64).fit(assembled)
