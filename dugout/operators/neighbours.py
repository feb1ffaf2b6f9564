"""Price-constrained k-nearest-neighbour search without an all-pairs comparison.

Queries and candidates are rows with ``athlete_id``, ``price``, a ``profile`` vector and a string blocking key ``cell``.
A cell with too many candidates for one task is split, level by level, into a tree of bounding boxes. A query searches
the nearest leaf first, then only boxes that could contain a closer match (Friedman et al., "An Algorithm for Finding
Best Matches in Logarithmic Expected Time", 1977). The search is exact, so the leaf size only affects task size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from dugout.operators.ranking import top_per_key
from dugout.operators.relational import aggregate, join_summary, union_by_name
from dugout.operators.vectors import as_matrix, aggregate_by_axis_sql
from dugout.session import compute_partitions
from dugout.sources.scratch import materialize

LEAF_SIZE = 8192

_AXES_PER_SPLIT = 3
_QUERY_BATCH_SIZE = 256
_NEIGHBOURS_ARROW_SCHEMA = pa.schema(
    {
        "athlete_id": pa.int64(),
        "place": pa.int32(),
        "similar_id": pa.int64(),
        "distance": pa.float64(),
    }
)
_NEIGHBOURS_SCHEMA = "athlete_id BIGINT, place INT, similar_id BIGINT, distance DOUBLE"

# Squared distance from a query's profile to a bounding box.
_BOX_DISTANCE_SQL = """aggregate(transform(profile, (x, axis) -> greatest(box.low[axis] - x, x - box.high[axis], 0D)),
                    0D, (total, gap) -> total + gap * gap)"""


def _search_leaves(
    queries: DataFrame, candidates: DataFrame, k: int, leaf_size: int
) -> DataFrame:
    """Find each query's ``k`` nearest affordable candidates in its cell, salting hot cells to mitigate skew."""

    def search_cell(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not query_table.num_rows or not candidate_table.num_rows:
            return _NEIGHBOURS_ARROW_SCHEMA.empty_table()
        candidate_table = candidate_table.sort_by("athlete_id")
        prices = candidate_table["price"].to_numpy()
        ids = candidate_table["athlete_id"].to_numpy()
        candidate_vectors = as_matrix(candidate_table["profile"])
        results = []
        for start in range(0, query_table.num_rows, _QUERY_BATCH_SIZE):
            batch = query_table.slice(start, _QUERY_BATCH_SIZE)
            query_vectors = as_matrix(batch["profile"])
            distance_scores = (candidate_vectors**2).sum(
                axis=1
            ) - 2 * query_vectors @ candidate_vectors.T
            distance_scores[prices > batch["price"].to_numpy()[:, None]] = np.inf
            for rank in range(1, k + 1):
                nearest = distance_scores.argmin(axis=1)
                matched = np.flatnonzero(
                    np.isfinite(distance_scores[np.arange(len(query_vectors)), nearest])
                )
                nearest = nearest[matched]
                distance_scores[matched, nearest] = np.inf
                distance = np.linalg.norm(
                    query_vectors[matched] - candidate_vectors[nearest], axis=1
                )
                columns = [
                    batch["athlete_id"].take(matched),
                    np.full(len(matched), rank),
                    ids[nearest],
                    distance,
                ]
                results.append(pa.table(columns, schema=_NEIGHBOURS_ARROW_SCHEMA))
        return pa.concat_tables(results)

    salt_counts = aggregate(
        queries, ["cell"], f"ceil(count(*) / {leaf_size}) AS shares"
    )
    salted_queries = join_summary(queries, salt_counts, ["cell"]).selectExpr(
        "*", "pmod(xxhash64(athlete_id), shares) AS share"
    )
    salted_candidates = join_summary(candidates, salt_counts, ["cell"]).selectExpr(
        "*", "explode(sequence(0L, shares - 1)) AS share"
    )
    return (
        _group_by_salted_cell(salted_queries)
        .cogroup(_group_by_salted_cell(salted_candidates))
        .applyInArrow(search_cell, _NEIGHBOURS_SCHEMA)
    )


def _group_by_salted_cell(df: DataFrame) -> GroupedData:
    # Both sides of the cogroup derive from the same table, so re-alias the columns to avoid ambiguous references.
    aliased = df.selectExpr(
        *(
            f"{name} AS {name}"
            for name in ("cell", "share", "athlete_id", "price", "profile")
        )
    )
    return aliased.repartition(
        compute_partitions(df.sparkSession), "cell", "share"
    ).groupBy("cell", "share")


def _build_tree(
    candidates: DataFrame, width: int, leaf_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split cells until all fit ``leaf_size``. Return candidates by leaf and each split cell's ``boxes`` per level."""
    bounds = [
        f"{aggregate_by_axis_sql('min', 'profile', width)} AS low",
        f"{aggregate_by_axis_sql('max', 'profile', width)} AS high",
    ]
    moments = [
        f"{aggregate_by_axis_sql('avg', 'profile', width)} AS mean",
        f"{aggregate_by_axis_sql('var_pop', 'profile', width)} AS spread",
    ]
    split_axes = f"""slice(sort_array(transform(spread, (size, axis) ->
        struct(high[axis] > low[axis] AS varies, size, axis)), false), 1, {_AXES_PER_SPLIT}).axis"""
    # Always separate an axis's minimum from its maximum, even if rounding makes the mean equal to one of them.
    split_condition = (
        "profile[axis] > greatest(mean[axis], low[axis]) OR profile[axis] = high[axis]"
    )
    leaves, levels = [], []
    while True:
        cell_stats = aggregate(
            candidates, ["cell"], "count(*) AS members", *bounds, *moments
        )
        oversized_cells = materialize(
            cell_stats.filter(f"members > {leaf_size}").selectExpr(
                "*", f"{split_axes} AS axes"
            )
        )
        if oversized_cells.isEmpty():
            return union_by_name([*leaves, candidates]), levels
        leaves.append(candidates.join(oversized_cells, "cell", "left_anti"))
        split_candidates = materialize(
            candidates.join(oversized_cells, "cell").selectExpr(
                "athlete_id",
                "price",
                "profile",
                "cell AS parent",
                f"concat(cell, '/', array_join(transform(axes, axis -> IF({split_condition}, '1', '0')), '')) AS cell",
            )
        )
        boxes = aggregate(
            split_candidates,
            ["parent", "cell"],
            "min(price) AS cheapest",
            "count(*) AS members",
            *bounds,
        )
        boxes_by_parent = aggregate(
            boxes,
            ["parent"],
            "collect_list(struct(cell, cheapest, members, low, high)) AS boxes",
        )
        levels.append(materialize(boxes_by_parent.withColumnRenamed("parent", "cell")))
        candidates = split_candidates.drop("parent")


def _descend(
    queries: DataFrame, levels: list[DataFrame], next_cells_expr: str
) -> DataFrame:
    """Route queries to leaves. At each split cell, the SQL ``next_cells_expr`` selects among the affordable boxes."""
    affordable_boxes = f"""transform(filter(boxes, box -> box.cheapest <= price),
                               box -> struct({_BOX_DISTANCE_SQL} AS gap, box.members, box.cell))"""
    for level in levels:
        queries = (
            queries.join(level, "cell", "left")
            .selectExpr("* EXCEPT (boxes)", f"{affordable_boxes} AS boxes")
            .selectExpr(
                "* EXCEPT (cell, boxes)",
                f"explode(coalesce({next_cells_expr}, array(cell))) AS cell",
            )
        )
    return queries


def find_nearest_affordable(
    queries: DataFrame,
    candidates: DataFrame,
    width: int,
    k: int,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """For each query, return up to ``k`` candidates in the same cell that cost no more, ranked nearest first."""
    if candidates.groupBy("cell").count().filter(f"count > {leaf_size}").isEmpty():
        return _search_leaves(queries, candidates, k, leaf_size)

    # Identical profiles cannot be split. Keep the k cheapest, which are affordable whenever any of the rest are.
    pruned_candidates = top_per_key(
        candidates, ["cell", "profile"], "price, athlete_id", k
    ).drop("place")
    candidates, levels = _build_tree(
        materialize(pruned_candidates), width, max(leaf_size, k)
    )

    box_sort_keys = f"transform(boxes, box -> struct(box.members < {k} AS too_few, box.gap, box.cell))"
    initial_leaves = materialize(
        _descend(queries, levels, f"slice(sort_array({box_sort_keys}), 1, 1).cell")
    )
    initial_matches = materialize(
        _search_leaves(initial_leaves, candidates, k, leaf_size)
    )

    squared_radii = initial_matches.filter(f"place = {k}").selectExpr(
        "athlete_id", "distance * distance AS reach"
    )
    with_radius = queries.join(squared_radii, "athlete_id", "left")
    leaves_in_radius = _descend(
        with_radius,
        levels,
        "filter(boxes, box -> reach IS NULL OR box.gap < reach).cell",
    )
    remaining_leaves = materialize(
        leaves_in_radius.join(initial_leaves, ["athlete_id", "cell"], "left_anti")
    )
    matches = union_by_name(
        [initial_matches, _search_leaves(remaining_leaves, candidates, k, leaf_size)]
    ).drop("place")
    return top_per_key(matches, ["athlete_id"], "distance, similar_id", k).select(
        *_NEIGHBOURS_ARROW_SCHEMA.names
    )
