"""Minimal cost-complexity (weakest-link) pruning of a classification tree (Breiman et al., 1984).

Each step of the pruning path applies a cut, which collapses an internal node and its remaining descendant
splits into a leaf. A cut's effective alpha is its impurity increase per leaf removed. Cuts are computed
bottom-up: each node merges into its cut every descendant cut whose alpha is at least as high as its own.
The pruning path is all cuts sorted by ascending alpha.
"""

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.columns import column
from fitloom.functions.vectors import class_index
from fitloom.operators.ranking import with_running_totals
from fitloom.runtime.bounded import (
    collect_bounded,
    collect_distinct_values,
    create_local_df,
    collect_single_row,
    try_collect,
)
from fitloom.runtime.storage import materialize, release, scratch_scope
from fitloom.trees.forest import Forest, node_depth
from fitloom.trees.splits import MAX_DEPTH

# Cuts are computed on the driver for trees with up to this many splits, and level by level in Spark otherwise.
MAX_LOCAL_SPLITS = 200_000

_ROUNDING_TOLERANCE = 1e-12

# Metrics that a cut changes: total impurity, leaf count, and correctly classified train and test rows.
_DELTA_COLUMNS = ("impurity", "leaves", "train_right", "test_right")
_CUT_SCHEMA = f"node_id int, deepest int, {', '.join(f'{name} double' for name in _DELTA_COLUMNS)}"


def pruning_path(
    tree: Forest, test_df: DataFrame, label_col: str = "label"
) -> DataFrame:
    """Return alpha, impurity, tree size and train/test accuracy for each `step` from the full tree to its root."""
    nodes_df = materialize(_score_nodes(tree, test_df, label_col))
    leaf_sums = [
        F.sum(F.when(F.col("is_leaf"), F.col(name))).alias(name)
        for name in _DELTA_COLUMNS
    ]
    baseline = collect_single_row(
        nodes_df.agg(
            *leaf_sums, F.max("weight").alias("weight"), F.max("n_test").alias("n_test")
        )
    )
    initial_df = create_local_df(
        test_df.sparkSession,
        [(2**31 - 1, 0, *[0.0] * len(_DELTA_COLUMNS))],
        _CUT_SCHEMA,
    )
    cuts_df = (
        _compute_cuts(nodes_df)
        .unionByName(initial_df)
        .withColumn(
            "alpha", F.greatest(_effective_alpha(), F.lit(0.0)) / baseline["weight"]
        )
    )
    increments = {
        "count": F.lit(1),
        **{f"{name}_change": F.col(name) for name in _DELTA_COLUMNS},
    }
    steps_df = materialize(
        with_running_totals(cuts_df, [F.asc("alpha"), F.desc("node_id")], increments)
    )
    last_step_per_depth = collect_bounded(
        steps_df.groupBy("deepest").agg(F.max("count").alias("until")),
        MAX_DEPTH + 1,
        "depths",
    )
    depths = [
        F.when(F.col("count") < row["until"], row["deepest"])
        for row in last_step_per_depth
    ]
    step_totals = {
        name: baseline[name] + F.col(f"{name}_change") for name in _DELTA_COLUMNS
    }
    return steps_df.select(
        (F.col("count") - 1).cast("int").alias("step"),
        "alpha",
        (step_totals["impurity"] / baseline["weight"]).alias("impurity"),
        step_totals["leaves"].cast("int").alias("n_leaves"),
        F.greatest(F.lit(0), *depths).alias("depth"),
        (step_totals["train_right"] / baseline["weight"]).alias("train_accuracy"),
        F.try_divide(step_totals["test_right"], F.lit(baseline["n_test"])).alias(
            "test_accuracy"
        ),
    )


def prune(tree: Forest, alpha: float) -> Forest:
    """Return the tree after applying every cut whose effective alpha is at most `alpha`."""
    nodes_df = tree.nodes.select(
        "node_id", "depth", *_node_stats(), F.lit(0.0).alias("test_right")
    )
    total_weight = collect_single_row(tree.nodes.agg(F.max("weight").alias("weight")))[
        "weight"
    ]
    selected_cuts_df = _compute_cuts(nodes_df).filter(
        _effective_alpha() / total_weight <= alpha * (1 + _ROUNDING_TOLERANCE)
    )
    cut_roots_df = materialize(
        selected_cuts_df.select("node_id", F.lit(True).alias("is_cut"))
    )
    levels = collect_distinct_values(
        cut_roots_df.select(node_depth(F.col("node_id")).alias("depth")),
        "depth",
        MAX_DEPTH,
    )
    # Drop every descendant of a cut node. There are few cuts near the root, so Spark can broadcast them.
    remaining_df = tree.nodes
    for level in levels:
        ancestor_id = F.expr(
            f"if(depth > {level}, shiftright(node_id, depth - {level}), -node_id)"
        )
        level_cuts_df = cut_roots_df.filter(F.shiftright("node_id", level) == 1).select(
            F.col("node_id").alias("top")
        )
        remaining_df = remaining_df.join(
            level_cuts_df, ancestor_id == F.col("top"), "left_anti"
        )
    split_columns = {
        name: F.when(F.col("is_cut").isNull(), F.col(name))
        for name in ("feature", "threshold")
    }
    pruned_df = (
        remaining_df.join(cut_roots_df, "node_id", "left")
        .withColumns(split_columns)
        .select(tree.nodes.columns)
    )
    return Forest(
        materialize(pruned_df), tree.trees, tree.classes, tree.features, tree.output
    )


def _effective_alpha() -> Column:
    return F.try_divide("impurity", -F.col("leaves"))


def _node_stats() -> list[Column]:
    return [
        F.col("feature").isNull().alias("is_leaf"),
        (F.col("impurity") * F.col("weight")).alias("impurity"),
        F.lit(1.0).alias("leaves"),
        F.array_max("sums").alias("train_right"),
    ]


def _score_nodes(tree: Forest, test_df: DataFrame, label_col: str) -> DataFrame:
    """Score each node as if it were a leaf. Test rows are counted per leaf first, then rolled up to its ancestors."""
    leaf = F.col("leaves.node_id")[0].alias("leaf")
    actual = class_index(column(label_col), tree.classes).alias("actual")
    leaf_counts_df = tree.with_leaves(test_df).groupBy(leaf, actual).count()
    ancestors = F.expr(
        "explode(transform(sequence(1, length(bin(leaf))), up -> shiftright(leaf, up - 1)))"
    )
    class_counts_df = (
        leaf_counts_df.withColumn("node_id", ancestors)
        .groupBy("node_id", "actual")
        .agg(F.sum("count").alias("n"))
    )
    node_counts_df = class_counts_df.groupBy("node_id").agg(
        F.sum("n").alias("n_test"),
        F.map_from_entries(F.collect_list(F.struct("actual", "n"))).alias("by_class"),
    )
    n_correct = (
        F.zeroifnull(F.try_element_at("by_class", F.col("value").cast("int")))
        .cast("double")
        .alias("test_right")
    )
    scored_df = tree.nodes.join(node_counts_df, "node_id", "left")
    return scored_df.select(
        "node_id",
        "depth",
        "weight",
        F.zeroifnull("n_test").alias("n_test"),
        *_node_stats(),
        n_correct,
    )


def _compute_cuts(nodes_df: DataFrame) -> DataFrame:
    parents_df = nodes_df.filter(~F.col("is_leaf")).select(
        "node_id", "depth", *_DELTA_COLUMNS
    )
    children_df = nodes_df.filter(F.col("depth") > 0).select(
        F.shiftright("node_id", 1), "depth", *[-F.col(name) for name in _DELTA_COLUMNS]
    )
    splits_df = _merge_cuts(
        parents_df.union(children_df).withColumnRenamed("depth", "deepest")
    )
    local_splits = try_collect(splits_df, MAX_LOCAL_SPLITS)
    return (
        _compute_cuts_by_level(splits_df)
        if local_splits is None
        else create_local_df(
            nodes_df.sparkSession, _compute_cuts_in_memory(local_splits), _CUT_SCHEMA
        )
    )


def _merge_cuts(deltas_df: DataFrame) -> DataFrame:
    return deltas_df.groupBy("node_id").agg(
        F.max("deepest").alias("deepest"), *[F.sum(n).alias(n) for n in _DELTA_COLUMNS]
    )


def _compute_cuts_in_memory(splits: list[dict]) -> list[tuple]:
    heaps = {}
    for split in sorted(splits, key=lambda split: -split["node_id"]):
        node_id = split["node_id"]
        max_depth = split["deepest"]
        delta = np.array([split[name] for name in _DELTA_COLUMNS])
        smaller_heap, heap = sorted(
            (heaps.pop(2 * node_id, []), heaps.pop(2 * node_id + 1, [])), key=len
        )
        for cut in smaller_heap:
            heapq.heappush(heap, cut)
        # The leaf count delta is negative, so these ratios are negated alphas.
        while heap and heap[0][0] <= delta[0] / delta[1]:
            _, _, descendant_max_depth, descendant_delta = heapq.heappop(heap)
            max_depth = max(max_depth, descendant_max_depth)
            delta = delta + descendant_delta
        heapq.heappush(heap, (delta[0] / delta[1], node_id, max_depth, delta))
        heaps[node_id] = heap
    return [
        (node_id, max_depth, *delta.tolist())
        for _, node_id, max_depth, delta in heaps.get(1, [])
    ]


def _compute_cuts_by_level(splits_df: DataFrame) -> DataFrame:
    cuts_df = materialize(splits_df)
    for depth in reversed(
        range(collect_single_row(cuts_df.agg(F.max("deepest").alias("depth")))["depth"])
    ):
        ancestor_id = F.expr(
            f"shiftright(node_id, greatest(length(bin(node_id)) - 1 - {depth}, 0))"
        )
        candidates_df = cuts_df.withColumns(
            {"owner": ancestor_id, "alpha": _effective_alpha()}
        )
        order_by = [
            F.col("node_id") != F.col("owner"),
            F.desc("alpha"),
            F.asc("node_id"),
        ]
        should_merge = F.col("alpha") * (1 + _ROUNDING_TOLERANCE) >= F.col(
            "rise"
        ) / F.col("lost")
        cut_root_id = F.when(should_merge, F.col("owner")).otherwise(F.col("node_id"))
        with scratch_scope() as intermediates:
            cumulative_df = with_running_totals(
                candidates_df,
                order_by,
                {"rise": F.col("impurity"), "lost": -F.col("leaves")},
                ["owner"],
            )
        previous_df = cuts_df
        cuts_df = materialize(
            _merge_cuts(cumulative_df.withColumn("node_id", cut_root_id))
        )
        release(previous_df, *intermediates)
    return cuts_df
