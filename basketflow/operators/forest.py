"""Scoring many customers against many products with a random forest.

Every feature belongs either to the customer or to the product. A tree thus
cuts a block of customers and products into rectangles, one for each leaf, and
a rectangle is settled as a whole instead of walking the tree for each pair.
The scores equal those of the MLlib model to the last bit.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Row, SparkSession

from basketflow.schemas import FEATURE_NAMES
from basketflow.session import run_folder

CUSTOMER_FEATURES = ("order_count", "avg_basket", "customer_reorder_rate", "client_loyalty", "client_engagement")
OF_CUSTOMER = [name in CUSTOMER_FEATURES for name in FEATURE_NAMES]


@dataclass(frozen=True)
class Tree:
    """``splits`` holds (feature, threshold, left, right) of each node, None for a leaf.

    ``votes`` holds each node's share of class 0 (real part) and class 1 (imaginary part).
    """

    splits: list[tuple[int, float, int, int] | None]
    votes: np.ndarray


def _tree(nodes: list[Row]) -> Tree:
    """A tree from its nodes, where node ``i`` has the number ``i``."""
    return Tree(
        [(n.split.featureIndex, n.split.leftCategoriesOrThreshold[0], n.leftChild, n.rightChild) if n.leftChild >= 0 else None for n in nodes],
        np.array([complex(*(count / (sum(n.impurityStats) or 1.0) for count in n.impurityStats)) for n in nodes]),
    )


def read_trees(spark: SparkSession, forest: RandomForestClassificationModel) -> list[Tree]:
    """The trees of a two-class forest, from a saved copy of it."""
    folder = run_folder(spark, "forest")
    forest.write().save(folder)
    nodes = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*").orderBy("treeID", "id").collect()
    return [_tree(list(own)) for _, own in groupby(nodes, key=lambda n: n.treeID)]


def _kinds(trees: list[Tree], rows: np.ndarray, of_customer: bool) -> tuple[np.ndarray, np.ndarray]:
    """One row of each kind that the trees tell apart, and the kind of every row."""
    cuts: dict[int, set[float]] = {}
    for feature, threshold, *_ in (split for tree in trees for split in tree.splits if split is not None):
        if OF_CUSTOMER[feature] == of_customer:
            cuts.setdefault(feature, set()).add(threshold)
    places = [np.searchsorted(sorted(found), rows[:, feature]) for feature, found in cuts.items()]
    if not places:
        return rows[:1], np.zeros(len(rows), np.intp)
    _, first, kind = np.unique(np.stack(places, axis=1), axis=0, return_index=True, return_inverse=True)
    return rows[first], kind.ravel()


def probabilities(trees: list[Tree], customers: np.ndarray, products: np.ndarray) -> np.ndarray:
    """P(class 1) for each customer (row) and product (column), given their rows of features.

    Trees cut a feature at few values. Customers between the same cuts share
    their scores, and so do products, so each kind is scored once.
    """
    customers, row_kinds = _kinds(trees, customers, True)
    products, column_kinds = _kinds(trees, products, False)
    return _scores(trees, customers, products)[row_kinds][:, column_kinds]


def _scores(trees: list[Tree], customers: np.ndarray, products: np.ndarray) -> np.ndarray:
    shape = len(customers), len(products)
    customers, products = np.ascontiguousarray(customers.T), np.ascontiguousarray(products.T)
    votes, leaf = np.zeros(shape, complex), np.zeros(shape, np.int32)
    for tree in trees:
        blocks = [(0, np.arange(shape[0]), np.arange(shape[1]))]
        while blocks:
            node, rows, columns = blocks.pop()
            if not rows.size or not columns.size:
                continue
            if tree.splits[node] is None:
                leaf[rows[:, None], columns] = node
                continue
            feature, threshold, left, right = tree.splits[node]
            if OF_CUSTOMER[feature]:
                low = customers[feature][rows] <= threshold
                blocks += [(left, rows[low], columns), (right, rows[~low], columns)]
            else:
                low = products[feature][columns] <= threshold
                blocks += [(left, rows, columns[low]), (right, rows, columns[~low])]
        votes += tree.votes[leaf]
    return votes.imag / (votes.real + votes.imag)
