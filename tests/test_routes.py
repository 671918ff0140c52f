"""Tests for route search: scratch table sizes and invariance to hub and shard settings."""

import random

import pytest

from dexloom.analytics import routing
from dexloom.config import MARKET
from dexloom.sources import scratch
from tests.samples import NATIVE, make_df

LINKS_SCHEMA = "pool string, token string, reserve double, other string, other_reserve double, fee double"


def collect_sale_plan(spark, pools: list[tuple], amount: float) -> list:
    links = [
        (pool, *direction, 0.003)
        for pool, a, x, b, y in pools
        for direction in ((a, x, b, y), (b, y, a, x))
    ]
    orders = [(token, amount) for token in {link[1] for link in links}]
    orders = make_df(spark, orders, "token string, amount double")
    return sorted(
        routing.plan_sales(
            orders, make_df(spark, links, LINKS_SCHEMA), MARKET
        ).collect()
    )


def test_hub_routes_are_not_materialized_per_spoke_token(spark, scratch_rows):
    exit_pools = [
        (f"exit {n}", "hub", 100.0 * n * n, NATIVE, 1e12 * n) for n in range(1, 41)
    ]
    spoke_pools = [
        (f"spoke {n}", f"t{n}", 1.0, "hub", 700.0 * n) for n in range(1, 201)
    ]
    routes = {
        leg.token: leg.pools
        for leg in collect_sale_plan(spark, exit_pools + spoke_pools, 1.0)
    }
    for spoke_pool, token, _, _, hub_reserve in spoke_pools:
        amount_in = 0.997 * hub_reserve * 0.997 / 1.997
        best_exit = max(
            (reserve_out / (reserve_in + amount_in), pool)
            for pool, _, reserve_in, _, reserve_out in exit_pools
        )
        assert routes[token] == f"{spoke_pool} > {best_exit[1]}"
    assert max(scratch_rows) <= 2 * len(exit_pools + spoke_pools)


def test_hub_and_shard_thresholds_do_not_change_sale_plan(spark, monkeypatch):
    rng, pools = random.Random(1), []
    for n in range(20):
        token0, token1 = rng.sample([*"ABCD", NATIVE], 2)
        pools.append(
            (f"p{n}", token0, rng.uniform(50, 200), token1, rng.uniform(50, 200))
        )
    pools += [(f"twin of {pool}", *sides) for pool, *sides in pools[:8]]
    baseline_plan = collect_sale_plan(spark, pools, 300.0)
    monkeypatch.setattr("dexloom.operators.routes.HUB_LINKS", 10)
    monkeypatch.setattr("dexloom.operators.routes.SHARD_LINKS", 5)
    assert collect_sale_plan(spark, pools, 300.0) == baseline_plan
    assert max(leg.hops for leg in baseline_plan) > 2


def test_sale_plan_is_empty_without_native_token_pool(spark):
    assert not collect_sale_plan(spark, [("p", "A", 1.0, "B", 1.0)], 1.0)
    assert not collect_sale_plan(spark, [], 1.0)


def test_low_disk_mode_restores_session_config_on_error(spark):
    original_values = [spark.conf.get(key) for key in scratch.LOW_DISK_SETTINGS]
    with pytest.raises(KeyError), scratch.low_disk_mode(spark):
        raise KeyError
    assert [spark.conf.get(key) for key in scratch.LOW_DISK_SETTINGS] == original_values
