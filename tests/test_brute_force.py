"""Compare queries that have no reference SQL with brute-force Python on small tables."""

import math
import random
from collections import Counter, defaultdict, deque
from itertools import combinations

import pytest

from dexloom import Tables, plain_sql
from dexloom.analytics import estimates, network, patterns, routing, traders
from dexloom.config import MARKET
from dexloom.operators import graphs, similarity
from dexloom.operators.pools import get_tradable_directions
from tests.compare import assert_matches_sql, assert_same_rows, to_records, run_sql
from tests.samples import NATIVE, G, make_df, make_pool_tables, make_swap, write_tables


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_sql(data_dir: str, name: str) -> list[dict]:
    return to_records(run_sql(data_dir, plain_sql.statement(name)))


def test_realized_gains_match_fifo_lot_accounting(spark, data_dir):
    trades_by_position = defaultdict(list)
    for trade in sorted(
        run_reference_sql(data_dir, "native_trades"),
        key=lambda t: (t["created_at"], t["id"]),
    ):
        trades_by_position[trade["sender"], trade["token"]].append(trade)
    expected = []
    for (trader, token), trades in trades_by_position.items():
        lots, matched, unmatched, proceeds, cost = deque(), 0, 0, 0.0, 0.0
        for trade in trades:
            units = int(trade["amount"])
            price = int(trade["native"]) / units / G
            if trade["is_buy"]:
                lots.append((units, price))
                continue
            while units and lots:
                lot_units, lot_price = lots.popleft()
                sold_units = min(lot_units, units)
                if sold_units < lot_units:
                    lots.appendleft((lot_units - sold_units, lot_price))
                units = units - sold_units
                matched = matched + sold_units
                proceeds = proceeds + sold_units * price
                cost = cost + sold_units * lot_price
            unmatched += units
        if trader is not None and matched + unmatched:
            amounts = {"matched_amount": matched, "unmatched_amount": unmatched}
            amounts["open_amount"] = sum(lot_units for lot_units, _ in lots)
            values = {"proceeds_native": proceeds, "cost_native": cost}
            expected.append({"trader": trader, "token": token, **amounts, **values})
    assert_same_rows(traders.trader_realized_gains(spark, data_dir), expected)


def test_multi_hop_prices_match_breadth_first_search(spark, data_dir):
    edges = run_reference_sql(data_dir, "pool_directions")
    decimals = {
        row["id"]: row["decimals"]
        for row in run_reference_sql(data_dir, "token_info_view")
    }
    frontier, visited, hops = {NATIVE: (None, 1.0)}, {}, 0
    while frontier:
        visited |= {token: (hops, *quote) for token, quote in frontier.items()}
        candidates = sorted(
            (
                -edge["other_reserve"] * frontier[edge["other"]][1],
                edge["pool"],
                edge["token"],
                edge["reserve"],
            )
            for edge in edges
            if edge["other"] in frontier and edge["token"] not in visited
        )
        frontier = {
            token: (pool, -neg_liquidity / reserve)
            for neg_liquidity, pool, token, reserve in reversed(candidates)
        }
        hops += 1
    scales = {
        token: 10.0 ** (0 if d is None else d - 9) for token, d in decimals.items()
    }
    expected = [
        {"token": token, "hops": hops, "via_pool": pool, "price_raw": raw_price}
        | {"price": raw_price * scales[token] if token in scales else None}
        for token, (hops, pool, raw_price) in visited.items()
    ]
    assert_same_rows(routing.multi_hop_prices(spark, data_dir), expected)


def test_account_rank_matches_pagerank_power_iteration(spark, data_dir, monkeypatch):
    monkeypatch.setattr(graphs, "LINKS_PER_SHARD", 3)
    transfers = run_reference_sql(data_dir, "transfers")
    out_weights = Counter()
    for transfer in transfers:
        out_weights[transfer["src"]] += transfer["msg_value"]
    accounts = {*out_weights, *(transfer["dst"] for transfer in transfers)}
    scores = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(20):
        dangling_mass = sum(
            score for account, score in scores.items() if account not in out_weights
        )
        contribs = dict.fromkeys(accounts, dangling_mass / len(accounts))
        for transfer in transfers:
            share = transfer["msg_value"] / out_weights[transfer["src"]]
            contribs[transfer["dst"]] += scores[transfer["src"]] * share
        scores = {
            account: 0.15 / len(accounts) + 0.85 * contribs[account]
            for account in accounts
        }
    expected = [
        {"account": account, "score": score} for account, score in scores.items()
    ]
    assert_same_rows(network.account_rank(spark, data_dir), expected)


def test_resolves_root_and_depth_for_long_chains(spark):
    nodes = [(n, n - 1 if n % 70 else None) for n in range(100)]
    result_df = graphs.with_root_and_depth(
        make_df(spark, nodes, "node int, parent int")
    )
    expected = [
        {"node": n, "parent": p, "root": n - n % 70, "depth": n % 70} for n, p in nodes
    ]
    assert_same_rows(result_df, expected)


def test_connected_components_of_long_paths_and_star_graph(spark):
    node_ids = random.Random(0).sample(range(1_000), 300)
    paths = [node_ids[:130], sorted(node_ids[130:200])]
    edges = [pair for path in paths for pair in zip(path, path[1:])]
    edges += [(node_ids[200], neighbor) for neighbor in node_ids[200:]] + [
        (node_ids[0], None),
        *edges[:5],
    ]
    expected = [
        {"node": node, "component": min(component)}
        for component in [*paths, node_ids[200:]]
        for node in sorted(component)[1:]
    ]
    assert_same_rows(
        graphs.connected_components(make_df(spark, edges, "a int, b int")), expected
    )


@pytest.mark.parametrize("unit", [1, 10**33])
def test_bot_round_trips_match_sql_near_thresholds(spark, tmp_path, unit):
    rng = random.Random(unit)
    timestamps = [rng.randrange(9_000) for _ in range(60)] + [0, 3_600, 3_601] * 10

    def generate_amount() -> int:
        size = rng.choice([9_900, 10_000, 10_100, rng.randint(9_000, 20_000)])
        return size * unit + rng.randint(-1, 1)

    swaps = [
        make_swap(
            f"{rng.getrandbits(40):x}",
            rng.choice(timestamps),
            "bot",
            src_token,
            generate_amount(),
            dst_token,
            generate_amount(),
        )
        for src_token, dst_token in (rng.sample("AB", 2) for _ in range(900))
    ]
    data_dir = write_tables(tmp_path, exchange_event=swaps)
    assert_matches_sql(
        patterns.round_trip_swaps(spark, data_dir), data_dir, "round_trip_swaps"
    )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sizes = defaultdict(list)
    for trade in run_reference_sql(data_dir, "native_trades"):
        sizes[trade["token"]].append(float(trade["native"]) / G)
    rows = estimates.approx_trade_size_quantiles(spark, data_dir).collect()
    assert {row.token: row.trades for row in rows} == {
        t: len(s) for t, s in sizes.items()
    }
    for token, n, *approx_quantiles in rows:
        sorted_sizes = sorted(sizes[token])
        for q, estimate in zip((0.5, 0.9, 0.99), approx_quantiles):
            low = max(math.floor((q - 0.005) * n), 1)
            high = min(math.ceil((q + 0.005) * n), n)
            assert sorted_sizes[low - 1] <= estimate <= sorted_sizes[high - 1]


def test_audience_overlap_matches_exact_jaccard_similarity(spark, data_dir):
    audiences = defaultdict(set)
    for side in run_reference_sql(data_dir, "token_sides"):
        audiences[side["token"]] |= {side["sender"]} - {None}
    eligible_tokens = sorted(
        token for token, audience in audiences.items() if len(audience) >= 10
    )
    overlaps = {
        (a, b): len(audiences[a] & audiences[b]) / len(audiences[a] | audiences[b])
        for a, b in combinations(eligible_tokens, 2)
    }
    rows = estimates.approx_audience_overlap(spark, data_dir).collect()
    actual = {(a, b): overlap for a, b, overlap in rows}
    assert len(actual) == len(rows)
    assert all(overlap == overlaps[pair] >= 0.3 for pair, overlap in actual.items())
    assert actual and actual.keys() == {
        pair for pair, overlap in overlaps.items() if overlap >= 0.3
    }


def test_duplicate_sets_produce_all_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "SETS_PER_TILE", 2)
    member_ranges = [range(10), range(2, 12), range(10), range(50, 60), range(5)]
    sets = {f"t{n}": set(member_ranges[n % 5]) for n in range(14)} | {
        "lone": set(range(1, 13))
    }
    rows = [
        (owner, member)
        for owner, members in sets.items()
        for member in [*members, min(members)]
    ]
    overlaps = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(
            sorted(owner for owner in sets if len(sets[owner]) >= 10), 2
        )
    }
    result_df = similarity.find_similar_sets(
        make_df(spark, rows, "owner string, member int"), 0.3, 10
    )
    assert sorted(result_df.collect()) == [
        (*pair, jaccard) for pair, jaccard in overlaps.items() if jaccard
    ]


@pytest.mark.parametrize("sets", [120, 2_400])
def test_members_common_to_all_sets_do_not_explode_candidate_pairs(
    spark, monkeypatch, sets
):
    monkeypatch.setattr(similarity, "SETS_PER_TILE", 10)
    rare_members = {f"t{n:04}": range(10 * n, 10 * n + 6) for n in range(1, sets)} | {
        "twin": range(11, 17)
    }
    rows = [
        (owner, member)
        for owner, members in rare_members.items()
        for member in [-1, -2, -3, -4, *members]
    ]
    candidate_counts = []
    original_meet = similarity._meet

    def meet_spy(*args):
        candidate_counts.append(original_meet(*args).count())
        return original_meet(*args)

    monkeypatch.setattr(similarity, "_meet", meet_spy)
    result_df = similarity.find_similar_sets(
        make_df(spark, rows, "owner string, member int"), 0.3, 4
    )
    assert result_df.collect() == [("t0001", "twin", 9 / 11)]
    assert candidate_counts[0] <= 20


def test_sets_dominated_by_common_members_are_similar(spark):
    rare_members = {"small": [1], "small too": [2], "large": range(10, 17)}
    rows = [
        (owner, member)
        for owner, members in rare_members.items()
        for member in [-1, -2, -3, *members]
    ]
    result_df = similarity.find_similar_sets(
        make_df(spark, rows, "owner string, member int"), 0.3, 4
    )
    assert result_df.collect() == [("small", "small too", 3 / 5)]


def test_order_is_split_evenly_across_all_identical_pools(spark, tmp_path):
    pools = make_pool_tables(
        *((f"p{n}", "A", 100 * G, NATIVE, 100 * G) for n in range(12))
    )
    plan = routing.best_execution_routes(
        spark, write_tables(tmp_path, **pools)
    ).collect()
    assert [leg.share for leg in plan] == pytest.approx([1 / 12] * 12)


def test_order_split_matches_fine_grained_greedy_search(spark):
    pools = {
        "deep": ("A", 1_000.0, NATIVE, 2_000.0 * G),
        "shallow": ("A", 100.0, NATIVE, 230.0 * G),
        "poor": ("A", 100.0, NATIVE, 10.0 * G),
        "to B": ("A", 500.0, "B", 50.0),
        "from B": ("B", 80.0, NATIVE, 1_700.0 * G),
    }

    def quote_route(route: str, amount: float) -> float:
        for pool in route.split(" > "):
            _, reserve, _, other_reserve = pools[pool]
            amount = other_reserve * 0.997 * amount / (reserve + 0.997 * amount)
        return amount / G

    allocations = dict.fromkeys(["deep", "shallow", "poor", "to B > from B"], 0.0)
    for _ in range(3_000):
        best_route = max(
            allocations,
            key=lambda r: quote_route(r, allocations[r] + 0.1)
            - quote_route(r, allocations[r]),
        )
        allocations[best_route] += 0.1

    schema = "pool string, token string, reserve double, other string, other_reserve double, fee double"
    directions = [
        (p, *s, 0.003)
        for p, (a, x, b, y) in pools.items()
        for s in ((a, x, b, y), (b, y, a, x))
    ]
    orders_df = make_df(
        spark,
        [("A", 300.0), ("cut off", 1.0), (None, 1.0)],
        "token string, amount double",
    )
    plan = routing.plan_sales(
        orders_df, make_df(spark, directions, schema), MARKET
    ).collect()
    expected = {route: amount for route, amount in allocations.items() if amount}
    assert {leg.pools: leg.amount_in for leg in plan} == pytest.approx(
        expected, abs=0.11
    )
    assert all(
        leg.native_out == pytest.approx(quote_route(leg.pools, leg.amount_in))
        for leg in plan
    )
    assert plan[0].total_native_out >= sum(
        quote_route(route, amount) for route, amount in expected.items()
    )


def test_prefers_longer_liquid_route_over_dust_pool(spark, tmp_path):
    token_pairs = zip("ABCD", [*"BCD", NATIVE])
    liquid_pools = [(f"from {a}", a, 10**6 * G, b, 10**6 * G) for a, b in token_pairs]
    data_dir = write_tables(
        tmp_path, **make_pool_tables(*liquid_pools, ("dust", "B", 1_000, NATIVE, 1_000))
    )
    (leg,) = (
        routing.best_execution_routes(spark, data_dir).filter("token = 'A'").collect()
    )
    assert leg.pools == "from A > from B > from C > from D"
    assert round(leg.native_out) == 9_503


def test_plan_output_is_at_least_best_simple_path_output(spark, data_dir):
    adjacency = defaultdict(list)
    for edge in run_reference_sql(data_dir, "pool_directions"):
        adjacency[edge["token"]].append(
            (edge["other"], edge["reserve"], edge["other_reserve"])
        )

    def find_max_output(path: list[str], amount: float) -> float:
        outputs = (
            find_max_output(
                [*path, neighbor],
                float(reserve_out)
                * 0.997
                * amount
                / (float(reserve_in) + 0.997 * amount),
            )
            for neighbor, reserve_in, reserve_out in adjacency[path[-1]]
            if neighbor not in path
        )
        return amount / G if path[-1] == NATIVE else max(outputs, default=0)

    amounts = {
        token: float(edges[0][1]) / 100
        for token, edges in adjacency.items()
        if token != NATIVE
    }
    tables = Tables(spark, data_dir)
    directions_df = get_tradable_directions(tables.pairs, tables.syncs).selectExpr(
        "*", "0.003D AS fee"
    )
    orders_df = make_df(spark, list(amounts.items()), "token string, amount double")
    plan_df = routing.plan_sales(orders_df, directions_df, MARKET)
    output_by_token = dict(plan_df.select("token", "total_native_out").collect())
    for token, amount in amounts.items():
        assert output_by_token.get(token, 0) >= find_max_output([token], amount) * (
            1 - 1e-9
        )


def test_every_connected_token_has_fully_allocated_plan(spark, data_dir):
    plans = defaultdict(list)
    for leg in routing.best_execution_routes(spark, data_dir).collect():
        plans[leg.token].append(leg)
    connected = routing.multi_hop_prices(spark, data_dir).filter("hops > 0").collect()
    assert plans.keys() == {row.token for row in connected}
    for legs in plans.values():
        pools = [pool for leg in legs for pool in leg.pools.split(" > ")]
        assert len(pools) == len(set(pools))
        assert sum(leg.share for leg in legs) == pytest.approx(1)
        assert legs[0].total_native_out >= legs[0].single_route_native_out * (1 - 1e-9)


def test_triangular_arbitrage_selects_best_pools_per_direction(spark, tmp_path):
    tables = make_pool_tables(
        ("ab", "a", 100, "b", 110),
        ("ba", "b", 100, "a", 120),
        ("bc", "b", 100, "c", 100),
        ("ca", "c", 100, "a", 100),
        ("empty", "c", 0, "a", 100),
    )
    cycles_df = routing.triangular_arbitrage(spark, write_tables(tmp_path, **tables))
    assert sorted(cycles_df.collect()) == [
        ("a", "b", "c", "ab", "bc", "ca", 1.1),
        ("a", "c", "b", "ca", "bc", "ba", 1.2),
    ]
