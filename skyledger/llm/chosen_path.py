"""Chosen-path trees for generating candidates in a set similarity join.

Each node samples some MinHash tokens and partitions its sets by their values for those tokens.
Two sets of similarity s share a token with probability s, and a node samples 1/threshold tokens
on average. A pair at the threshold therefore shares one node per depth in expectation, while
unrelated sets separate quickly (Christiani, Pagh and Sivertsen, "Scalable and robust set
similarity join", 2018).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.shingles import MINWISE_TOKENS, TOKEN_BYTES
from skyledger.operators.joins import lookup_join
from skyledger.sources.workspace import pin

# Sets that still share a large node at this depth are too similar for further splits to separate.
MAX_DEPTH = 6
_LEVELS_PER_SHUFFLE = 2
_MAX_TREES = 1000


def required_tree_count(threshold: float, recall: float) -> int:
    """Return the number of trees needed to reach `recall` at full depth for pairs at `threshold`."""
    base_picks, extra_prob = divmod(1 / threshold, 1)
    outcomes = []
    for n_shared in range(MINWISE_TOKENS + 1):
        prob = threshold**n_shared * (1 - threshold) ** (MINWISE_TOKENS - n_shared)
        miss_prob = 0.0
        for _ in range(MAX_DEPTH):
            token_miss_prob = 1 - n_shared / MINWISE_TOKENS * (1 - miss_prob)
            miss_prob = token_miss_prob**base_picks * (
                1 - extra_prob + extra_prob * token_miss_prob
            )
        outcomes.append((math.comb(MINWISE_TOKENS, n_shared) * prob, miss_prob))
    for n_trees in range(1, _MAX_TREES):
        if sum(prob * miss_prob**n_trees for prob, miss_prob in outcomes) <= 1 - recall:
            return n_trees
    raise ValueError(
        f"A recall of {recall} is out of reach at a threshold of {threshold}"
    )


def build_trees(
    signatures: DataFrame, threshold: float, n_trees: int, leaf_size: int, seed: int
) -> tuple[DataFrame, DataFrame | None]:
    """Partition sets (`id`, `signature`) until nodes fit `leaf_size` or `MAX_DEPTH` is reached.

    Returns the members (`node`, `id`) of the leaves, which hold from two to `leaf_size` sets, and
    the members of the remaining oversized nodes, or None if there are no oversized nodes.
    """
    roots = F.array([F.xxhash64(F.lit(seed), F.lit(tree)) for tree in range(n_trees)])
    frontier = signatures.select("id", "signature", roots.alias("nodes"))
    leaves = []
    for depth in range(_LEVELS_PER_SHUFFLE, MAX_DEPTH + 1, _LEVELS_PER_SHUFFLE):
        members = frontier.select("id", "signature", F.explode("nodes").alias("node"))
        for _ in range(_LEVELS_PER_SHUFFLE):
            members = _split_nodes(members, threshold)
        members = members.select("node", "id")
        node_sizes = pin(members.groupBy("node").count().filter(F.col("count") > 1))
        assignments = pin(lookup_join(members, node_sizes, ["node"], "id"))
        leaves.append(assignments.filter(F.col("count") <= leaf_size).drop("count"))
        oversized = assignments.filter(F.col("count") > leaf_size).drop("count")
        if node_sizes.filter(F.col("count") > leaf_size).isEmpty():
            return reduce(DataFrame.union, leaves), None
        if depth < MAX_DEPTH:
            nodes_by_id = oversized.groupBy("id").agg(
                F.collect_list("node").alias("nodes")
            )
            frontier = pin(frontier.drop("nodes").join(nodes_by_id, "id"))
    return reduce(DataFrame.union, leaves), oversized


def _split_nodes(members: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to one child node per token sampled by its current node."""
    uniform_draw = F.pmod("node", F.lit(2**20)) / 2**20
    picks = F.sequence(F.lit(1), F.floor(uniform_draw + 1 / threshold).cast("int"))
    token_index = F.pmod(F.xxhash64("node", "pick"), F.lit(MINWISE_TOKENS)).cast("int")
    token = F.substring("signature", token_index * TOKEN_BYTES + 1, TOKEN_BYTES)
    exploded = members.withColumn("pick", F.explode(picks))
    return exploded.select(
        "id", "signature", F.xxhash64("node", "pick", token).alias("node")
    )
