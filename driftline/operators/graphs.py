"""Root finding and connected components, in a number of iterations logarithmic in the path length.

Every iteration is materialized to shared storage. Edges are only joined to tables with one row per id,
so joins never fan out, and a hot key, such as an id referenced by a third of all edges, is salted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, zeroifnull

from driftline.joins import skewed_lookup_join
from driftline.sources.scratch import materialize, materialize_counting

# Each pass follows the previous pass's pointers this many times, quadrupling the depth covered.
_JUMPS_PER_PASS = 3


def find_roots(parents: DataFrame) -> DataFrame:
    """Find the root of each `node` by pointer jumping along `parent`. Nodes must be unique.

    Returns `node`, `root` and `n_steps`. The last two are null if the path leads into a cycle.
    """
    pending_df = materialize(
        parents.select(
            "node",
            col("parent").alias("root"),
            lit(1).cast("bigint").alias("n_steps"),
            lit(False).alias("done"),
        )
    )
    is_resolved = col("done")
    resolved_dfs = []
    depth_limit = 1
    may_have_deeper_nodes = True
    while may_have_deeper_nodes:
        pointers_df = reduce(DataFrame.union, resolved_dfs, pending_df).toDF(
            "root", "next_root", "next_steps", "next_done"
        )
        for _ in range(_JUMPS_PER_PASS):
            pending_df = skewed_lookup_join(
                pending_df, pointers_df, "root", "left"
            ).select(
                "node",
                coalesce("next_root", "root").alias("root"),
                (col("n_steps") + zeroifnull("next_steps")).alias("n_steps"),
                (is_resolved | coalesce("next_done", lit(True))).alias("done"),
            )
        depth_limit *= _JUMPS_PER_PASS + 1
        # Every node fewer than `depth_limit` steps from its root is now resolved. Any longer path has a
        # node at depth `depth_limit - 1`, so if there is none, all remaining paths lead into cycles.
        traversed_df, n_deepest = materialize_counting(
            pending_df, col("n_steps") == depth_limit - 1
        )
        resolved_dfs.append(traversed_df.filter(is_resolved))
        pending_df = traversed_df.filter(~is_resolved)
        may_have_deeper_nodes = n_deepest > 0
    roots_df = reduce(DataFrame.union, resolved_dfs).drop("done")
    return roots_df.unionByName(pending_df.select("node"), allowMissingColumns=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` connected by the undirected edges (`a`, `b`) with its component's minimum id, `root`.

    Each node points to its smallest lower-id neighbour, the resulting trees are contracted to their roots,
    and the process repeats on the edges between trees. Two iterations at least halve the connected nodes.
    """
    root_mappings = []
    while True:
        normalized_df = edges.select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        )
        edges, n_edges = materialize_counting(
            normalized_df.filter("a != b").distinct(), lit(True)
        )
        if not n_edges:
            break
        roots_df = find_roots(
            edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("parent"))
        )["node", "root"]
        root_mappings.append(roots_df)
        edges = _relabel(_relabel(edges, "a", roots_df), "b", roots_df)

    components_df = root_mappings.pop() if root_mappings else edges.toDF("node", "root")
    for mapping_df in reversed(root_mappings):
        components_df = materialize(
            _relabel(mapping_df, "root", components_df).unionByName(components_df)
        )
    return components_df.unionByName(
        components_df.select(col("root").alias("node"), "root").distinct()
    )


def _relabel(rows: DataFrame, name: str, roots_df: DataFrame) -> DataFrame:
    """Replace the ids in column `name` with their roots, leaving unmatched ids unchanged."""
    joined_df = skewed_lookup_join(
        rows,
        roots_df.select(col("node").alias(name), col("root").alias("_new")),
        name,
        "left",
    )
    return joined_df.withColumn(name, coalesce("_new", name)).select(*rows.columns)
