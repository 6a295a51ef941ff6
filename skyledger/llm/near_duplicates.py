"""Near-duplicate document detection using a chosen-path set similarity join.

1. Deduplicate documents with identical shingle sets, so exact duplicates add no further work.
2. Build independent trees that place similar sets in the same node (see `chosen_path`).
3. Generate just enough candidate pairs to connect each node. A leaf compares all its sketches and
   emits a spanning forest; an oversized node emits a star centred on its most representative set.
4. Verify candidates against the full shingle sets and merge the matches into connected components.
5. If a rejected candidate leaves a node split across components, compare the sets outside its
   largest component with all its other sets. This ensures the pruning in step 3 loses no match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import chosen_path, lookup, shingles
from skyledger.llm.blocks import apply_to_block_pairs
from skyledger.operators.components import connected_components
from skyledger.operators.joins import lookup_join
from skyledger.sources.workspace import pin, stage_as_parquet

_BLOCK_ROWS = 1024


def near_duplicate_groups(docs: DataFrame, **options) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    Accepts the same options as `label_documents`. A component is identified by its smallest
    document id, and that document is kept. Null texts and texts without words never match. A row
    with a null id is matched as usual, but is kept only if every id in its component is null.
    Duplicate rows each get a result, and rows that share only their id are separate documents.
    """
    return label_documents(docs, **options).drop("key", "group")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the smallest id, with all its columns.

    Texts without words belong to no group and are all kept. Rows with the same id and text are
    deduplicated. If several matching texts share the smallest id, the smallest hash breaks the tie.
    """
    labels = label_documents(docs, **options).filter(F.col("n_shingles") > 0)
    key_counts = pin(labels.groupBy("group", "key").count())
    sort_key = F.struct(F.isnull("key.doc_id"), "key")
    leaders = pin(
        key_counts.groupBy("group")
        .agg(F.min_by("key", sort_key).alias("leader"), F.sum("count").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )
    grouped = lookup_join(key_counts, leaders, ["group"], "key")
    duplicates = pin(
        grouped.filter((F.col("key") != F.col("leader")) | (F.col("count") > 1))
    )
    repeated_leaders = duplicates.filter(F.col("key") == F.col("leader")).select("key")
    unique_docs = lookup.anti_join_by_key(docs, duplicates)
    if repeated_leaders.isEmpty():
        return unique_docs
    return unique_docs.union(
        lookup.join_one_document_per_key(docs, repeated_leaders).select("row.*")
    )


def label_documents(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    leaf_size: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Return the `near_duplicate_groups` columns plus each row's `key` and an opaque `group` id.

    Two documents match if the Jaccard similarity of their shingle sets is at least `threshold`.
    A shingle is `shingle_words` words with A-Z lowercased; a shorter text is a single shingle.
    `recall` is a lower bound on the probability of finding a match. The worst case is a pair
    exactly at the threshold among many similar texts; the probability is far higher for all other
    pairs. There are no false positives.
    """
    if not (
        0 < threshold <= 1 and 0 < recall < 1 and shingle_words > 0 and leaf_size > 1
    ):
        raise ValueError(
            "Expected 0 < threshold <= 1, 0 < recall < 1 and positive sizes"
        )
    sketched = shingles.sketches(
        lookup.select_key_and_text(docs), shingle_words, ["key"]
    )
    rows = stage_as_parquet(
        sketched.withColumn("id", F.monotonically_increasing_id()), "sketches"
    )
    by_digest = rows.filter(F.col("size") > 0).groupBy("digest")
    digests = pin(
        by_digest.agg(F.min("id").alias("id"), F.min("key.doc_id").alias("first_id"))
    )
    sets = stage_as_parquet(
        rows.drop("digest").join(digests.select("id"), "id"), "distinct-sets"
    )

    n_trees = chosen_path.required_tree_count(threshold, recall)
    leaves, large = chosen_path.build_trees(sets, threshold, n_trees, leaf_size, seed)
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    components = _find_components(
        docs, sets, leaves, large, exact_threshold, shingle_words
    )

    digests = pin(_with_component(digests, components, "id", "group"))
    group_names = pin(digests.groupBy("group").agg(F.min("first_id").alias("name")))
    labels = pin(
        lookup_join(digests, group_names, ["group"], "id").select(
            "digest", "group", "name"
        )
    )
    doc_id = F.col("key.doc_id")
    component_id = F.coalesce("name", "key.doc_id")
    rows = rows.select("id", "key", "size", "digest")
    return lookup_join(rows, labels, ["digest"], "id", "left").select(
        doc_id,
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
        "key",
        "group",
    )


def _find_components(
    docs: DataFrame,
    sets: DataFrame,
    leaves: DataFrame,
    large: DataFrame | None,
    threshold: Fraction,
    width: int,
) -> DataFrame:
    """Return the connected components (node, component) of matching sets that share a tree node."""
    sketches = sets.select("id", "size", "parity")
    members = pin(_distinct_leaves(leaves))
    candidates = pin(_spanning_forests(members, sketches, threshold))

    required_ids = candidates.select(F.explode(F.array("a", "b")).alias("id"))
    required_ids = (
        required_ids if large is None else required_ids.union(large.select("id"))
    )
    keys = pin(sets.select("id", "key").join(required_ids.distinct(), "id"))
    texts = lookup.join_one_document_per_key(
        docs.select("doc_id", "text"), keys
    ).select("id", "row.text")
    full = pin(shingles.compute_shingle_sets(texts, width, ["id"]))

    if large is not None:
        star_pairs = pin(_star_candidate_pairs(large, full, threshold))
        members = members.union(star_pairs.select("node", "b"))
        candidates = candidates.union(star_pairs.filter(F.col("a") != F.col("b")))
    checked_pairs = _confirm(candidates, full, threshold)
    components = connected_components(checked_pairs.filter("linked"))

    rejected = checked_pairs.filter(~F.col("linked"))
    if rejected.isEmpty():
        return components
    for id_col in ("a", "b"):
        rejected = _with_component(rejected, components, id_col, f"part_{id_col}")
    disconnected = rejected.filter(F.col("part_a") != F.col("part_b"))
    unresolved_nodes = pin(
        candidates.join(disconnected, ["a", "b"]).select("node").distinct()
    )
    members = lookup_join(members, unresolved_nodes, ["node"], "id", "left_semi")
    members = pin(
        _with_component(members, components, "id", "part").join(sketches, "id")
    )
    new_edges = _confirm(
        _cross_component_pairs(members, threshold), full, threshold
    ).filter("linked")
    if new_edges.isEmpty():
        return components
    return connected_components(checked_pairs.filter("linked").union(new_edges))


def _with_component(
    df: DataFrame, components: DataFrame, id_col: str, name: str
) -> DataFrame:
    """Add the component of the set in `id_col` as column `name`, defaulting to the set's own id."""
    labels = components.select(
        F.col("node").alias(id_col), F.col("component").alias(name)
    )
    return df.join(labels, id_col, "left").withColumn(name, F.coalesce(name, id_col))


def _distinct_leaves(leaves: DataFrame) -> DataFrame:
    """Deduplicate leaves by their members, since most trees produce the same small leaves."""
    leaf_members = leaves.groupBy("node").agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )
    distinct = leaf_members.groupBy("ids").agg(F.min("node").alias("node"))
    return distinct.select("node", F.explode("ids").alias("id"))


def _spanning_forests(
    leaves: DataFrame, sketches: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the edges (node, a, b) of a minimum spanning forest of each leaf's candidate pairs."""

    def build_forests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [
                (node, *pair)
                for node, leaf in zip(batch["node"].to_pylist(), batch["leaf"])
                for pair in _build_spanning_forest(
                    pa.RecordBatch.from_struct_array(leaf.values), threshold
                )
            ]
            columns = np.array(pairs, np.int64).reshape(-1, 3).T
            yield pa.record_batch(list(columns), names=["node", "a", "b"])

    leaf = F.collect_list(F.struct("id", "size", "parity")).alias("leaf")
    leaf_sketches = leaves.join(sketches, "id").groupBy("node").agg(leaf)
    return leaf_sketches.mapInArrow(build_forests, "node bigint, a bigint, b bigint")


def _build_spanning_forest(
    leaf: pa.RecordBatch, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Run Prim's algorithm over the pairs that the sketches cannot rule out."""
    weights = shingles.min_difference_ratio(leaf, leaf, threshold)
    candidates = np.flatnonzero((weights <= 1).sum(axis=1) > 1)
    ids = leaf["id"].to_numpy()[candidates]
    weights = weights[np.ix_(candidates, candidates)]
    distance = np.full(len(ids), np.inf)
    parent = np.zeros(len(ids), int)
    current = 0
    for _ in range(len(ids) - 1):
        weights[:, current] = distance[current] = np.inf
        parent[weights[current] < distance] = current
        distance = np.minimum(distance, weights[current])
        current = distance.argmin()
        if distance[current] <= 1:
            yield tuple(sorted((ids[current], ids[parent[current]])))


def _star_candidate_pairs(
    large: DataFrame, full: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each oversized node's centre `a` with every member `b` that could match within the node.

    Shingles unique to one set cannot be part of an intersection, which gives an upper bound
    (`reach`) on the size of the sets it can match. The smaller set of any matching pair satisfies
    `size <= reach`. This prunes templated pages with too much unique text before any comparison.
    """
    numerator, denominator = threshold.as_integer_ratio()
    member_sets = full.join(large.select("id").distinct(), "id")
    exploded = member_sets.select("id", F.explode("shingles").alias("shingle"))
    shingle_counts = exploded.groupBy("shingle").agg(
        F.count("*").alias("n_sets"), F.min("id").alias("id")
    )
    unique_counts = shingle_counts.filter(F.col("n_sets") == 1).groupBy("id").count()
    n_shared = F.col("size") - F.zeroifnull("count")
    max_size = F.call_function(
        "div", n_shared * (denominator + numerator), F.lit(numerator)
    ) - F.col("size")
    sizes = member_sets.select("id", F.size("shingles").cast("bigint").alias("size"))
    size_bounds = sizes.join(unique_counts, "id", "left").select(
        "id", "size", max_size.alias("reach")
    )

    members = pin(large.join(size_bounds, "id"))
    centre_priority = F.struct(F.col("reach") / F.col("size"), -F.col("size"), "id")
    centres = pin(
        members.filter(F.col("size") <= F.col("reach"))
        .groupBy("node")
        .agg(
            F.max_by("id", centre_priority).alias("a"), F.min("size").alias("smallest")
        )
    )
    joined = lookup_join(members, centres, ["node"], "id")
    return joined.filter(F.col("reach") >= F.col("smallest")).selectExpr(
        "node", "a", "id AS b"
    )


def _confirm(pairs: DataFrame, full: DataFrame, threshold: Fraction) -> DataFrame:
    """Flag each distinct pair (a, b) as `linked` if its full sets meet the Jaccard threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    pairs = pin(pairs.select("a", "b").distinct())
    # Join the star centre last to avoid shuffling its shingle set once per pair.
    paired = pairs.join(full.toDF("b", "theirs"), "b")
    paired = lookup_join(paired, full.toDF("a", "mine"), ["a"], "b")
    overlap = F.size(F.array_intersect("mine", "theirs")).cast("bigint")
    size_sum = F.size("mine").cast("bigint") + F.size("theirs")
    return pin(
        paired.select(
            "a",
            "b",
            (overlap * (denominator + numerator) >= size_sum * numerator).alias(
                "linked"
            ),
        )
    )


def _cross_component_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs (a, b) that share a node but belong to different components."""
    component_sizes = members.groupBy("node", "part").count()
    largest = pin(
        component_sizes.groupBy("node").agg(
            F.max_by("part", F.struct("count", "part")).alias("part")
        )
    )
    outsiders = lookup_join(members, largest, ["node", "part"], "id", "left_anti")
    columns = "node AS group", "id AS lot", "id", "part", "size", "parity"
    kernel = partial(_find_candidate_pairs, threshold=threshold)
    sides = outsiders.selectExpr(*columns), members.selectExpr(*columns)
    return apply_to_block_pairs(*sides, kernel, "a bigint, b bigint", _BLOCK_ROWS)


def _find_candidate_pairs(
    outsiders: pa.Table, members: pa.Table, threshold: Fraction
) -> pa.Table:
    is_candidate = outsiders["part"].to_numpy()[:, None] != members["part"].to_numpy()
    if is_candidate.any():
        is_candidate &= (
            shingles.min_difference_ratio(outsiders, members, threshold) <= 1
        )
    left_idx, right_idx = np.nonzero(is_candidate)
    pair_ids = outsiders["id"].to_numpy()[left_idx], members["id"].to_numpy()[right_idx]
    return pa.table({"a": np.minimum(*pair_ids), "b": np.maximum(*pair_ids)})
