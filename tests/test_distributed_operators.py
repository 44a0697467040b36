"""Test the distributed operators against simple single-machine reference implementations."""

import random
import statistics

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, desc

from candlemill import frames
from candlemill.operators.components import component_roots, star_roots
from candlemill.operators.histories import map_histories
from candlemill.operators.medians import aggregate_with_median
from candlemill.operators.ordering import with_sort_position
from candlemill.operators.queries import distinct_symbols
from candlemill.operators.return_series import iter_unit_vectors
from candlemill.schemas import DOUBLE, LONG, TEXT, schema_of
from tests.builders import make_df, stored


@pytest.mark.parametrize("max_ordered", [1_000_000, 3])
def test_medians_are_exact_after_one_or_more_refinement_passes(spark, max_ordered):
    rng = np.random.default_rng(3)
    groups = {
        "single": [2.5],
        "pair": [1.0, 4.0],
        "even": rng.lognormal(size=60_000),
        "odd": rng.standard_cauchy(size=20_001),
        "tied in the middle": [*[1.0] * 9_000, *rng.normal(1, 1, 6_000)],
        "two heaps": [0.0] * 5_000 + [10.0] * 5_000,
        "infinite ends": [-np.inf, -np.inf, 1.0, 2.0, np.inf, np.inf, np.inf],
    }
    rows = [
        (name, float(value)) for name, samples in groups.items() for value in samples
    ]
    df = make_df(spark, schema_of(name=TEXT, value=DOUBLE), rows).repartition(7)
    result = aggregate_with_median(
        df, ["name"], "value", "median", count("*").alias("n"), max_ordered=max_ordered
    )
    assert {row.name: (row.n, row.median) for row in result.collect()} == {
        name: (len(samples), statistics.median(samples))
        for name, samples in groups.items()
    }


def test_medians_are_exact_when_group_count_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 100)
    df = spark.range(6000).selectExpr("id % 2000 AS name", "double(id) AS value")
    result = aggregate_with_median(
        df, ["name"], "value", "median", count("*").alias("n")
    )
    assert sorted(map(tuple, result.collect())) == [
        (n, 3, n + 2000.0) for n in range(2000)
    ]


@pytest.mark.parametrize(
    "find, edges_per_batch",
    [(component_roots, "2"), (component_roots, "10000"), (star_roots, "2")],
)
def test_connected_components_of_chains_stars_and_cycles(
    spark, configure, find, edges_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch})
    nodes = list(range(400))
    random.Random(5).shuffle(nodes)
    chain = nodes[:200]
    star = nodes[200:350]
    cycle = nodes[350:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *zip(cycle[1:], cycle),
    ]
    roots = find(make_df(spark, schema_of(a=LONG, b=LONG), edges).repartition(5))
    assert sorted(map(tuple, roots.collect())) == sorted(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    )


def test_connected_components_converge_on_chain_needing_many_iterations(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    roots = component_roots(
        spark.range(5_000).select("id", (col("id") + 1).alias("next"))
    )
    assert sorted(map(tuple, roots.collect())) == [
        (node, 0) for node in range(1, 5_001)
    ]


def test_symbol_histories_are_not_split_by_batch_or_chunk_boundaries(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    lengths = {f"S{n}": length for n, length in enumerate([1, 6, 7, 8, 50, 1, 14, 3])}
    bars = stored(spark, {symbol: range(length) for symbol, length in lengths.items()})

    def count_bars(histories):
        assert (histories.values("close_price") == histories.positions()).all()
        symbols = histories.table["symbol"].take(histories.last_rows())
        return pa.table({"symbol": symbols, "bars": histories.lengths})

    result = map_histories(
        bars, count_bars, schema_of(symbol=TEXT, bars=LONG), chunk_rows=10
    )
    assert sorted(map(tuple, result.collect())) == sorted(lengths.items())


def test_return_vectors_are_unchanged_when_long_calendar_splits_batch():
    days = np.arange(400_000)
    returns = [
        [{"day": n, "change": 0.5}, {"day": 9 + n, "change": -0.5}] for n in range(7)
    ]
    batch = pa.record_batch({"symbol": list("ABCDEFG"), "moves": returns})
    symbols, matrices = zip(*iter_unit_vectors(iter([batch]), days))
    assert len(matrices) > 1 and pa.concat_arrays(symbols) == batch["symbol"]
    expected = (np.eye(7, len(days)) - np.eye(7, len(days), 9)) / np.sqrt(2)
    np.testing.assert_allclose(np.vstack(matrices), expected)


def test_sort_positions_are_global_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked_df = with_sort_position(
        spark.range(1000).repartition(3), "place", desc("id")
    )
    assert all(row.place == 1000 - row.id for row in ranked_df.collect())


def test_distinct_symbols_are_sorted_by_code_point(spark, configure, rough_dir):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    symbols = [row.symbol for row in distinct_symbols(spark, rough_dir).collect()]
    assert symbols == sorted(set(symbols)) and len(symbols) > 10
