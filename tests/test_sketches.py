"""Approximate reports checked against exact brute-force answers."""

import collections

import pandas as pd

from roadlens import queries
from roadlens.operators.sketches import heavy_hitters, misra_gries_batches
from roadlens.plans import delays


def test_percentiles_within_rank_error(spark, medium_dir):
    inc = queries.incidents(spark, medium_dir)
    exact = delays.with_delay(inc).select("area_name", "delay_days").toPandas()
    got = queries.approx_delay_percentiles(spark, medium_dir).toPandas()
    assert len(got) == exact["area_name"].nunique()
    for _, row in got.iterrows():
        values = exact.loc[exact.area_name == row.area_name, "delay_days"]
        n = len(values)
        assert row.reports == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            assert (values == v).any()
            assert (values <= v).sum() >= (q - 0.01) * n
            assert (values >= v).sum() >= (1 - q - 0.01) * n


def test_distinct_addresses_within_five_percent(spark, medium_dir):
    inc = queries.incidents(spark, medium_dir).where("area_name IS NOT NULL").toPandas()
    got = queries.approx_distinct_addresses(spark, medium_dir).toPandas()
    for _, row in got.iterrows():
        part = inc[inc.area_name == row.area_name]
        assert row.incidents == len(part)
        exact = part.address.dropna().nunique()
        assert abs(row.distinct_addresses - exact) <= 0.05 * exact


def test_heavy_hitters_bounds(spark, medium_dir):
    inc = queries.incidents(spark, medium_dir).select("address").toPandas()
    counts = inc.address.dropna().value_counts()
    n = counts.sum()
    got = queries.heavy_hitter_addresses(spark, medium_dir).toPandas()
    listed = dict(zip(got.address, got.estimated_count))
    for addr, c in counts.items():
        if c >= 0.01 * n:
            assert addr in listed
    for addr, est in listed.items():
        assert counts[addr] >= 0.009 * n
        assert counts[addr] - 0.001 * n <= est <= counts[addr]
    assert list(got.estimated_count) == sorted(got.estimated_count, reverse=True)


def test_misra_gries_small_capacity_undercounts_within_bound():
    # Skewed stream: one key holds a third of the rows.
    keys = ["hot"] * 400 + [f"k{i % 50}" for i in range(800)] + [None] * 30
    batches = [pd.DataFrame({"key": keys[i : i + 97]}) for i in range(0, len(keys), 97)]
    out = next(misra_gries_batches(iter(batches), capacity=9))
    total = int(out.loc[out.key.isna(), "rows"].iloc[0])
    assert total == 1200
    truth = collections.Counter(k for k in keys if k is not None)
    est = dict(zip(out.key.dropna(), out.estimate[out.key.notna()]))
    assert len(est) <= 9
    for k, c in truth.items():
        assert c - total / 10 <= est.get(k, 0) <= c


def test_heavy_hitters_with_hot_key_across_partitions(spark):
    rows = [("hot",)] * 3000 + [(f"k{i % 700}",) for i in range(6000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "address string").repartition(7)
    got = {r.address: r.estimated_count for r in heavy_hitters(df, "address", 0.01, 0.001).collect()}
    assert set(got) == {"hot"}
    assert 3000 - 9 <= got["hot"] <= 3000
