"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a per-node minimum with map-side
aggregation and a join that Spark can split, so no task has to hold a whole component or all edges of one node. An
initial pass contracts each partition's edges into stars with the same connectivity, which sparsifies dense components
and reduces the number of iterations.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dugout.operators.relational import aggregate, join_summary
from dugout.sources.scratch import materialize_as_table

_LINKS_PER_TASK = 250_000
_BATCHES_PER_CHUNK = 100


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_CHUNK)):
        nodes, endpoints = np.unique(
            [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
        )
        roots = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        yield pa.record_batch({"node": nodes, "other": nodes[roots]}).filter(
            nodes != nodes[roots]
        )


def _materialize_edges(edges_df: DataFrame) -> DataFrame:
    return materialize_as_table(edges_df.distinct())


def connected_components(
    df: DataFrame, edges_per_task: int = _LINKS_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` rows for the edges ``(a, b)``, where root is the smallest node in the component.

    Root nodes have no row of their own. Each step is materialized to shared storage, so losing an executor only
    requires recomputing one step.
    """
    df = materialize_as_table(df)
    edges_df = _materialize_edges(
        df.coalesce(1 + df.count() // edges_per_task).mapInArrow(
            _contract_to_stars, "node BIGINT, other BIGINT"
        )
    )
    while True:
        bidirectional_df = edges_df.union(edges_df.select("other", "node"))
        nodes_df = aggregate(
            bidirectional_df,
            ["node"],
            "least(node, min(other)) AS root",
            "count(*) AS degree",
        )
        if nodes_df.filter("root < node AND degree > 1").count() == 0:
            return edges_df.withColumnRenamed("other", "root")
        larger_neighbours_df = edges_df.selectExpr("other AS node", "node AS neighbour")
        large_star_df = _materialize_edges(
            join_summary(larger_neighbours_df, nodes_df, ["node"]).selectExpr(
                "neighbour AS node", "root AS other"
            )
        )
        with_root_df = join_summary(
            large_star_df,
            aggregate(large_star_df, ["node"], "min(other) AS root"),
            ["node"],
        )
        edges_df = _materialize_edges(
            with_root_df.selectExpr(
                "IF(other = root, node, other) AS node", "root AS other"
            )
        )
