"""Connected components using alternating large-star and small-star operations.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the longest path, and the number of edges never increases.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from candlemill.frames import checkpointed, materialize
from candlemill.operators.keys import join_null_safe
from candlemill.schemas import LONG, schema_of
from candlemill.storage import scratch_folder

_LINKS_SCHEMA = schema_of(node=LONG, root=LONG)


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` (smallest node) of its connected component.

    ``edges`` has two integer columns. Roots have no output row of their own. Edges within a batch
    are first contracted locally, which lets a small graph skip the distributed iterations.
    """
    return star_roots(
        edges.hint("rebalance").mapInArrow(_contract_batches, _LINKS_SCHEMA)
    )


def star_roots(edges: DataFrame) -> DataFrame:
    """Like :func:`component_roots`, but using only joins and aggregates, with no Python UDFs."""
    endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
        "root"
    )
    links = edges.select(*endpoints).filter("node != root")
    with scratch_folder(edges.sparkSession) as folder:
        for iteration in itertools.count():
            # With checkpoints, the digits in the plan's size estimate would quadruple each iteration.
            links = materialize(links, f"{folder}/{iteration}")
            if _is_star_forest(links):
                return checkpointed(links)
            links = _small_star(_large_star(links))


def find_local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Find the smallest reachable node for each node from 0 to ``n_nodes - 1``, within a task."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, node_indices = np.unique(
            np.concatenate(batch.columns), return_inverse=True
        )
        roots = nodes[find_local_components(len(nodes), *np.split(node_indices, 2))]
        yield pa.record_batch([nodes, roots], _LINKS_SCHEMA.names).filter(
            nodes != roots
        )


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    parents = _find_min_neighbours(links).withColumnRenamed("node", "root")
    return join_null_safe(links, parents, ["root"], "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour, replacing its links."""
    is_min_neighbour = col("root") == col("lowest")
    node = when(is_min_neighbour, col("node")).otherwise(col("root"))
    return (
        join_null_safe(links, _find_min_neighbours(links), ["node"], "inner")
        .select(node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots, and no root has a root of its own."""
    roles = links.select("node", lit(True).alias("has_root")).union(
        links.select("root", lit(False))
    )
    not_converged = bool_or("has_root") & (count("*") > 1)
    return (
        roles.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
