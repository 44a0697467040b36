"""Detect listings stored under multiple symbols by matching the bars they share.

A *fingerprint* is the 64-bit hash of a bar's date, close and positive volume. Two symbols are
linked if they share enough fingerprints. Candidate pairs are pruned without missing any link:

1. Fingerprints unique to one symbol are dropped, which leaves most symbols below the threshold.
2. Symbols with identical remaining fingerprints are deduplicated into one node with a count.
3. Linked symbols share either half of the required fingerprints among the *rare* ones, which occur
   in only a few symbols, or over half among the *frequent* ones. Rare fingerprints are counted per
   node pair, which filters out chance matches.
4. Nodes sharing a frequent fingerprint are bucketed by their minimum node ID. The thousands of
   fingerprints of a group of near-duplicates thus yield a few buckets, which are compared in tiles.

Each fingerprint produces a bounded number of rows, so the cost is linear in the history size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_json,
    unix_date,
    xxhash64,
)

from candlemill.frames import checkpointed
from candlemill.operators.clean import filter_priced_bars
from candlemill.operators.components import component_roots, find_local_components
from candlemill.operators.keys import join_null_safe
from candlemill.operators.tiles import Tile, compare_tiles, assign_tiles
from candlemill.schemas import LONG, schema_of

_LINK_SUMMARY_SCHEMA = schema_of(node=LONG, root=LONG, neighbours=LONG)
_COLUMNS_PER_PRODUCT = 4_096
_MAX_RARE_FREQUENCY = 16


def find_rename_groups(
    stored: DataFrame, min_shared: int = 20, block_size: int = 1_000
) -> DataFrame:
    """Return each linked symbol with its group's current symbol and size and its direct link count.

    Groups are the connected components of the link graph. The current symbol is the one with the
    most recent bar, with ties going to the symbol that sorts first.
    """
    if min_shared < 2:
        raise ValueError("one shared bar is no evidence of a rename")
    symbols = checkpointed(
        _find_shared_fingerprints(filter_priced_bars(stored), min_shared)
    )
    nodes = checkpointed(
        symbols.groupBy("twin_set")
        .agg(
            count("*").alias("twins"),
            F.min(struct((-unix_date("last_date")).alias("age"), "symbol")).alias(
                "current"
            ),
            first("prints").alias("prints"),
            first("rare").alias("rare"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    link_summaries = checkpointed(_compare_candidates(nodes, min_shared, block_size))
    neighbour_counts = link_summaries.groupBy("node").agg(
        F.sum("neighbours").alias("neighbours")
    )
    linked_nodes = (
        nodes.join(
            component_roots(link_summaries.select("node", "root")), "node", "left"
        )
        .join(neighbour_counts, "node", "left")
        .withColumns(
            {
                "root": coalesce("root", "node"),
                "links": col("twins") - 1 + coalesce("neighbours", lit(0)),
            }
        )
        .filter(col("links") > 0)
    )
    groups = linked_nodes.groupBy("root").agg(
        F.min("current")["symbol"].alias("current_symbol"),
        F.sum("twins").alias("group_size"),
    )
    nodes_with_groups = join_null_safe(linked_nodes, groups, ["root"], "inner")
    return join_null_safe(symbols, nodes_with_groups, ["twin_set"], "inner").select(
        "symbol", "current_symbol", "group_size", "links"
    )


def _find_shared_fingerprints(bars: DataFrame, min_shared: int) -> DataFrame:
    """Collect the fingerprints that each candidate symbol shares with others, rarest first."""
    fingerprints = bars.filter(col("volume") > 0).select(
        "symbol", xxhash64("trade_date", "close_price", "volume").alias("print")
    )
    shared = (
        fingerprints.groupBy("print")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    rarest_first = sort_array(collect_list(struct("holders", "print")))["print"]
    is_rare = col("holders") <= _MAX_RARE_FREQUENCY
    candidates = (
        join_null_safe(fingerprints, shared, ["print"], "inner")
        .groupBy("symbol")
        .agg(rarest_first.alias("prints"), count_if(is_rare).alias("rare"))
        .filter(array_size("prints") >= min_shared)
    )
    last_dates = bars.groupBy("symbol").agg(F.max("trade_date").alias("last_date"))
    return candidates.join(last_dates, "symbol").withColumn(
        "twin_set", sha2(to_json("prints"), 256)
    )


def _bucket_by_rare_fingerprints(nodes: DataFrame, min_overlap: int) -> DataFrame:
    """Bucket node pairs sharing at least ``min_overlap`` rare fingerprints by the lower node ID."""
    exploded = nodes.select(
        "node", explode(F.slice("prints", 1, col("rare"))).alias("print")
    )
    inverted_index = exploded.groupBy("print").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    return (
        inverted_index.select("nodes", posexplode("nodes").alias("place", "node"))
        .select("node", explode(F.slice("nodes", 1, col("place"))).alias("bucket"))
        .groupBy("node", "bucket")
        .count()
        .filter(col("count") >= min_overlap)
        .select(explode(array("node", "bucket")).alias("node"), "bucket")
    )


def _bucket_by_frequent_fingerprints(nodes: DataFrame, min_overlap: int) -> DataFrame:
    """Assign node pairs sharing at least ``min_overlap`` frequent fingerprints to a common bucket.

    Uses prefix filtering: the rarest shared fingerprint cannot be among either node's last
    ``min_overlap - 1``, so those are dropped, which filters out placeholder bars.
    """
    prefix_length = greatest(
        array_size("prints") - col("rare") - (min_overlap - 1), lit(0)
    )
    prefix = F.slice("prints", col("rare") + 1, prefix_length)
    exploded = nodes.select("node", explode(prefix).alias("print"))
    buckets = (
        exploded.groupBy("print")
        .agg(F.min("node").alias("bucket"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    return join_null_safe(exploded, buckets, ["print"], "inner").select(
        "node", "bucket"
    )


def _compare_candidates(
    nodes: DataFrame, min_shared: int, block_size: int
) -> DataFrame:
    rare_buckets = _bucket_by_rare_fingerprints(nodes, min_shared // 2)
    frequent_buckets = _bucket_by_frequent_fingerprints(
        nodes, min_shared - min_shared // 2 + 1
    )
    candidates = checkpointed(rare_buckets.union(frequent_buckets).distinct())
    node_details = (
        candidates.groupBy("node")
        .agg(collect_list("bucket").alias("buckets"))
        .join(nodes.select("node", "twins", "prints"), "node")
    )
    tiled = (
        assign_tiles(candidates, "node", block_size)
        .join(node_details, "node")
        .withColumn("earlier", F.filter("buckets", lambda other: other < col("bucket")))
        .drop("buckets")
    )
    return compare_tiles(
        tiled, partial(_find_links, min_shared=min_shared), _LINK_SUMMARY_SCHEMA
    )


def _find_links(tile: Tile, min_shared: int) -> pa.Table:
    """Return each linked node's lowest reachable node and linked symbol count within a tile.

    A pair that appears in multiple buckets is counted only in the first.
    """
    is_link = (_overlaps(tile, "prints") >= min_shared) & (
        _overlaps(tile, "earlier") == 0
    )
    left_indices, right_indices = tile.pairs(is_link)
    left_nodes, right_nodes = tile.each_side(lambda rows: rows["node"].to_numpy())
    left_symbol_counts, right_symbol_counts = tile.each_side(
        lambda rows: rows["twins"].to_numpy()
    )
    nodes = np.union1d(left_nodes, right_nodes)
    src = np.searchsorted(nodes, left_nodes)[left_indices]
    dst = np.searchsorted(nodes, right_nodes)[right_indices]
    neighbours = np.zeros_like(nodes)
    np.add.at(neighbours, src, right_symbol_counts[right_indices])
    np.add.at(neighbours, dst, left_symbol_counts[left_indices])
    roots = nodes[find_local_components(len(nodes), src, dst)]
    return pa.table([nodes, roots, neighbours], _LINK_SUMMARY_SCHEMA.names).filter(
        neighbours > 0
    )


def _overlaps(tile: Tile, name: str) -> np.ndarray:
    """Count the shared elements of a list column for every pair of left and right rows."""
    sides = tile.each_side(
        lambda rows: (
            len(rows),
            pc.list_parent_indices(rows[name]).to_numpy(),
            pc.list_flatten(rows[name]).to_numpy(),
        )
    )
    common = np.intersect1d(*(entries for _, _, entries in sides))
    overlaps = np.zeros((len(tile.left), len(tile.right)), np.float32)
    for start in range(0, len(common), _COLUMNS_PER_PRODUCT):
        columns = common[start : start + _COLUMNS_PER_PRODUCT]
        left, right = (_build_incidence_matrix(*side, columns) for side in sides)
        overlaps += left @ right.T
    return overlaps


def _build_incidence_matrix(
    size: int, rows: np.ndarray, entries: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((size, len(columns)), np.float32)
    mask = np.isin(entries, columns)
    matrix[rows[mask], np.searchsorted(columns, entries[mask])] = 1
    return matrix
