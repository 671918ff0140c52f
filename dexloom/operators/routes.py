"""Find routes from every token to the native token and select a pool-disjoint subset.

For an input x, a route pays out `rate * x / (1 + drag * x)`. Its `path` alternates token and pool
IDs, and all routes with the same token and hop count are packed into one binary value.

Edges are partitioned into shards, and a token's routes are sent once per shard with an edge to it
rather than once per edge. Edges are sharded by source token, except that the edges of a *hub* (a
high-degree token) are sharded by destination token. This avoids the skew of one shard receiving
the routes of all the hub's neighbours.
"""

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from dexloom.operators.frames import join_skewed, union_all
from dexloom.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_count,
    low_disk_mode,
)
from dexloom.sources.shipping import ship_package

# Number of Pareto layers to keep. A route dominated by a chain of this many routes is pruned.
DOMINANCE_LAYERS = 3
# A token with more than `HUB_LINKS` edges is a hub. Neither size affects the resulting routes.
HUB_LINKS = 64
SHARD_LINKS = 2048

_ROUTE_DDL = "token int, amount double, rate double, drag double, pools array<int>"
_ROUTE_SCHEMA = pa.schema(
    {
        "token": pa.int32(),
        **dict.fromkeys(("amount", "rate", "drag"), pa.float64()),
        "pools": pa.list_(pa.int32()),
    }
)

# (destination token ID, pool ID, (1 - fee) / source reserve, destination reserve)
_Edge = tuple[int, int, float, float]


def find_disjoint_routes(edges: DataFrame, native_token: str) -> DataFrame:
    """Return the routes (token, amount, rate, drag, pools) to split each token's amount across.

    `edges` is the output of `pools.get_tradable_directions` plus a `fee` and the source token's
    nullable `amount`. Each edge is prepended to every route of its destination token that
    `_update_pareto_front` retains, and a `_RouteSelector` selects among these candidates.
    """
    spark = edges.sparkSession
    ship_package(spark)
    with low_disk_mode(spark):
        edges, edge_count = materialize_with_count(edges)
        ids = materialize(_assign_integer_ids(edges))
        token_ids, pool_ids = (
            ids.filter(condition).drop("is_pool")
            for condition in ("NOT is_pool", "is_pool")
        )
        edges = materialize(_encode_edges(edges, token_ids, pool_ids))
        native_row = token_ids.filter(col("name") == native_token).first()
        if native_row:
            search_results = _search_routes(edges, native_row["number"])
            selected = _select_non_hub_routes(edges, edge_count, search_results).union(
                _select_hub_routes(search_results)
            )
        else:
            selected = spark.createDataFrame([], _ROUTE_DDL)
        return materialize(_decode_routes(selected, token_ids, pool_ids))


def _assign_integer_ids(edges: DataFrame) -> DataFrame:
    """Assign each token and pool an integer ID in name order, since names break route ties."""
    names = edges.selectExpr(
        "stack(3, false, token, false, other, true, pool) AS (is_pool, name)"
    )
    indexed = names.distinct().orderBy("is_pool", "name").rdd.zipWithIndex()
    schema = f"{names.schema.toDDL()}, number int"
    return edges.sparkSession.createDataFrame(
        indexed.map(lambda x: (*x[0], x[1])), schema
    )


def _encode_edges(
    edges: DataFrame, token_ids: DataFrame, pool_ids: DataFrame
) -> DataFrame:
    """Encode edges with integer IDs. `is_onward` marks those a third token can route through."""
    hub_flags = edges.groupBy("token").agg((F.count("*") > HUB_LINKS).alias("is_hub"))
    predecessors = edges.groupBy("other").agg(F.min("token"), F.max("token"))
    predecessors = predecessors.toDF("token", "first", "last")
    edges = join_skewed(edges, hub_flags.join(predecessors, "token", "left"), "token")
    edges = edges.withColumn("is_onward", expr("first <> other OR last <> other"))
    for name, ids in (("token", token_ids), ("other", token_ids), ("pool", pool_ids)):
        edges = edges.join(ids.toDF(name, "number"), name).drop(name)
        edges = edges.withColumnRenamed("number", name)
    gain_expr = "double((1 - fee) / reserve) AS gain"
    edge_expr = f"struct(other, pool, {gain_expr}, double(other_reserve) AS depth)"
    return edges.selectExpr(
        "token",
        "other",
        "double(amount) AS amount",
        "is_hub",
        "is_onward",
        f"{edge_expr} AS link",
    )


def _decode_routes(
    routes: DataFrame, token_ids: DataFrame, pool_ids: DataFrame
) -> DataFrame:
    steps = routes.selectExpr(
        "*", "pools[0] AS route", "posexplode(pools) AS (step, number)"
    )
    return (
        steps.join(pool_ids, "number")
        .groupBy("token", "route", "amount", "rate", "drag")
        .agg(sort_array(collect_list(struct("step", "name")))["name"].alias("pools"))
        .join(token_ids.toDF("name", "token"), "token")
        .selectExpr("name AS token", "amount", "rate", "drag", "pools")
    )


def _with_shard(edges: DataFrame, edge_count: int) -> DataFrame:
    shard_hash = xxhash64(expr("if(is_hub, other, token)"))
    return edges.withColumn("shard", pmod(shard_hash, edge_count // SHARD_LINKS + 1))


def _search_routes(edges: DataFrame, native_id: int) -> DataFrame:
    """Return, by `hops`, the `routes` usable by non-hub tokens and all hub candidates (`offers`).

    Routes are simple paths, visiting no token twice. They are extended backwards from the native
    token, one pool per iteration, until no new route survives pruning. If there are no arbitrage
    cycles, the result includes the optimal route for every amount. With such cycles the problem is
    as hard as longest path, and an optimal route may occasionally be missed.
    """
    search_edges = edges.filter("is_hub OR is_onward")
    search_edges = _with_shard(search_edges, search_edges.count())
    reader_shards = (
        search_edges.groupBy("other").agg(collect_set("shard")).toDF("token", "readers")
    )
    keep_flags = (
        edges.groupBy("other").agg(bool_or(~col("is_hub"))).toDF("token", "is_kept")
    )
    state = materialize(
        search_edges.groupBy("shard", "token", "is_hub")
        .agg(F.max("amount").alias("amount"), collect_list("link").alias("links"))
        .join(keep_flags.join(reader_shards, "token", "left"), "token", "left")
        .withColumns(
            dict.fromkeys(("front", "routes", "offers"), lit(None).cast("binary"))
        )
    )
    hubs = (
        state.filter("is_hub")
        .dropDuplicates(["token"])
        .select("token", "readers", "front")
    )
    seed_route = np.array([(1.0, 0.0, [native_id])], _make_route_dtype(0)).tobytes()
    seed_columns = {
        "token": lit(native_id),
        "routes": lit(seed_route),
        "offers": lit(None).cast("binary"),
    }
    results = [
        edges.sparkSession.range(1).selectExpr("0 AS hops").withColumns(seed_columns)
    ]
    new_routes = results[0].join(reader_shards, "token")
    checkpointer = IterationCheckpointer()
    for hops in count(1):
        messages = new_routes.filter("routes IS NOT NULL")
        messages = messages.selectExpr("explode(readers) AS shard", "token", "routes")
        shards = union_all(
            [state.withColumn("routes", lit(None)).drop("offers"), messages]
        )
        state, metrics = checkpointer.advance(
            shards.groupBy("shard").applyInArrow(
                _make_route_extender(hops), state.schema
            ),
            gained=F.count("routes"),
        )
        locally_pruned = state.filter("is_hub AND routes IS NOT NULL").select(
            "token", "routes"
        )
        hub_candidates = union_all([hubs, locally_pruned])
        parts = [
            hub_candidates.groupBy("token").applyInArrow(
                _make_route_merger(hops), hub_candidates.schema
            ),
            state.filter("is_kept AND NOT is_hub AND routes IS NOT NULL").select(
                "token", "routes"
            ),
            state.filter("offers IS NOT NULL AND amount > 0").select(
                "token", "amount", "offers"
            ),
        ]
        results.append(materialize(union_all(parts).withColumn("hops", lit(hops))))
        if not metrics["gained"]:
            return union_all(results)
        merged = results[-1].filter("front IS NOT NULL")
        hubs = merged.select(hubs.columns)
        new_routes = union_all([merged, state.filter("NOT is_hub")])


def _make_route_dtype(hops: int) -> np.dtype:
    return np.dtype(
        [("rate", "<f8"), ("drag", "<f8"), ("path", "<i4", (2 * hops + 1,))]
    )


def _iter_edge_lists(rows: pa.Table) -> Iterator[list[_Edge]]:
    edge_lists = rows["links"].combine_chunks()
    edges = list(
        zip(*(field.to_numpy().tolist() for field in edge_lists.flatten().flatten()))
    )
    offsets = np.cumsum([0, *edge_lists.value_lengths().to_numpy()]).tolist()
    return (edges[start:end] for start, end in pairwise(offsets))


def _prepend_edge(
    edge: _Edge, rate: np.ndarray, drag: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each route's rate and drag after prepending the edge."""
    _, _, gain, depth = edge
    return gain * depth * rate, gain * (1 + depth * drag)


def _make_route_extender(hops: int) -> Callable[[pa.Table], pa.Table]:
    """Build an iteration's per-shard function, which prepends edges to the incoming routes."""
    input_dtype = _make_route_dtype(hops - 1)
    output_dtype = _make_route_dtype(hops)

    def extend_routes(token: int, edge: _Edge, suffixes: np.ndarray) -> bytes:
        is_simple = (suffixes["path"] != token).all(axis=1)
        routes = np.empty(np.count_nonzero(is_simple), output_dtype)
        if len(routes):
            rate, drag, path = (suffixes[name][is_simple] for name in input_dtype.names)
            routes["rate"], routes["drag"] = _prepend_edge(edge, rate, drag)
            routes["path"][:, :2], routes["path"][:, 2:] = (token, edge[1]), path
        return routes.tobytes()

    def extend_shard(rows: pa.Table) -> pa.Table:
        state, messages = rows.filter(rows["links"].is_valid()), rows.filter(
            rows["links"].is_null()
        )
        unpacked = (
            np.frombuffer(routes, input_dtype)
            for routes in messages["routes"].to_pylist()
        )
        suffixes = dict(zip(messages["token"].to_pylist(), unpacked))
        columns = (state[name].to_pylist() for name in ("token", "is_hub", "front"))
        updates = []
        for token, is_hub, front, edges in zip(*columns, _iter_edge_lists(state)):
            active_edges = (edge for edge in edges if edge[0] in suffixes)
            candidates = b"".join(
                extend_routes(token, edge, suffixes[edge[0]]) for edge in active_edges
            )
            updates.append(
                (
                    *_update_pareto_front(front, candidates, output_dtype),
                    candidates if is_hub and candidates else None,
                )
            )
        state = state.drop_columns(["front", "routes"])
        for name, values in zip(("front", "routes", "offers"), zip(*updates)):
            state = state.append_column(name, pa.array(values, pa.binary()))
        return state

    return extend_shard


def _make_route_merger(hops: int) -> Callable[[pa.Table], pa.Table]:
    """Build an iteration's per-hub function, which merges and prunes the routes from all shards."""

    def merge(rows: pa.Table) -> pa.Table:
        front, routes = (
            b"".join(rows[x].drop_null().to_pylist()) for x in ("front", "routes")
        )
        state = rows.filter(rows["routes"].is_null()).select(["token", "readers"])
        for name, value in zip(
            ("front", "routes"),
            _update_pareto_front(front, routes, _make_route_dtype(hops)),
        ):
            state = state.append_column(name, pa.array([value], pa.binary()))
        return state

    return merge


def _update_pareto_front(
    front: bytes | None, candidates: bytes, dtype: np.dtype
) -> tuple[bytes | None, bytes | None]:
    """Return a token's updated `front` and the candidates in its top `DOMINANCE_LAYERS` layers.

    A route dominates another if it has both a higher `rate`, which determines the payout for tiny
    amounts, and a higher `rate / drag`, its maximum payout. The front stores these two values for
    every retained route. Layers after the first provide fallbacks for tokens that cannot use a
    dominating route because it already passes through them.
    """
    if not candidates:
        return front, None
    routes = np.frombuffer(candidates, dtype)
    old_points = np.frombuffer(front or b"").reshape(-1, 2)
    new_points = np.column_stack([routes["rate"], routes["rate"] / routes["drag"]])
    points = np.vstack([old_points, new_points])
    order = np.argsort(-points[:, 0])
    if not np.diff(points[order, 0]).all():
        by_path = np.arange(len(points))
        by_path[len(old_points) :] = len(old_points) + np.lexsort(
            routes["path"].T[::-1]
        )
        order = by_path[np.lexsort(-points[by_path].T[::-1])]
    max_payouts = points[order, 1]
    is_retained = np.zeros(len(order), bool)
    for _ in range(DOMINANCE_LAYERS):
        is_retained |= max_payouts > np.append(
            -np.inf, np.maximum.accumulate(max_payouts)[:-1]
        )
        max_payouts[is_retained] = -np.inf
    retained = order[is_retained]
    added = np.sort(retained[retained >= len(old_points)]) - len(old_points)
    return points[retained].tobytes(), routes.take(added).tobytes() or None


class _RouteSelector:
    """Greedily select an order's routes from candidates sorted by descending payout.

    A candidate is skipped if it reuses a pool, or if its initial rate is below the best route's
    marginal rate at the full order amount.
    """

    def __init__(self, token: int, amount: float) -> None:
        self.token, self.amount = token, amount
        self.used, self.bar = {token}, None

    def takes(self, rate: float, drag: float, pools: list[int]) -> bool:
        """Select the route if it is eligible given earlier selections; return whether it was."""
        if self.bar is None:
            self.bar = rate / np.square(1 + drag * self.amount)
        if rate < self.bar or not self.used.isdisjoint(pools):
            return False
        self.used.update(pools)
        return True

    def offers(self, edge: _Edge, suffixes: list[np.ndarray]) -> Iterator[tuple]:
        """Yield an edge's eligible routes as (-payout, pools, rate, drag), in sorted order."""
        *coefficients, paths, offsets = suffixes
        rate, drag = _prepend_edge(edge, *coefficients)
        payout = np.fmax(rate * self.amount / (1 + drag * self.amount), 0)
        while edge[1] not in self.used:
            payout[rate < (self.bar or 0)] = -1
            if (best_payout := payout.max()) < 0:
                return
            tied = np.flatnonzero(payout == best_payout)
            path, best_index = min(
                (paths[offsets[i] : offsets[i + 1]].tolist(), i) for i in tied
            )
            if self.used.isdisjoint(path):
                payout[best_index] = -1
                yield -best_payout, [edge[1], *path[1::2]], rate[best_index], drag[
                    best_index
                ]
            else:
                payout[
                    np.logical_or.reduceat(
                        np.isin(paths, list(self.used)), offsets[:-1]
                    )
                ] = -1


def _select_non_hub_routes(
    edges: DataFrame, edge_count: int, search_results: DataFrame
) -> DataFrame:
    """Select routes for non-hub tokens without materializing their candidates."""
    edges = _with_shard(edges.filter("amount > 0 AND NOT is_hub"), edge_count)
    orders = edges.groupBy("shard", "token").agg(
        F.max("amount").alias("amount"), collect_list("link").alias("links")
    )
    reader_shards = edges.selectExpr("shard", "other AS token").distinct()
    messages = search_results.filter("routes IS NOT NULL").select(
        "token", "hops", "routes"
    )
    shards = union_all([orders, messages.join(reader_shards, "token")])
    return shards.groupBy("shard").applyInArrow(_select_routes_in_shard, _ROUTE_DDL)


def _select_routes_in_shard(rows: pa.Table) -> pa.Table:
    orders = rows.filter(rows["links"].is_valid())
    messages = rows.filter(rows["links"].is_null())
    routes_by_token = defaultdict(list)
    suffixes = {}
    selected = []
    for token, hops, routes in zip(
        messages["token"].to_pylist(), messages["hops"], messages["routes"]
    ):
        routes_by_token[token].append(
            np.frombuffer(routes.as_buffer(), _make_route_dtype(hops.as_py()))
        )
    for token, parts in routes_by_token.items():
        path_lengths = np.repeat(
            [part["path"].shape[1] for part in parts], list(map(len, parts))
        )
        fields = ("rate", "drag", "path")
        flattened = (
            np.concatenate([part[field].ravel() for part in parts]) for field in fields
        )
        suffixes[token] = [*flattened, np.append(0, np.cumsum(path_lengths))]
    selectors = map(
        _RouteSelector, orders["token"].to_pylist(), orders["amount"].to_pylist()
    )
    for selector, edges in zip(selectors, _iter_edge_lists(orders)):
        candidates = (
            selector.offers(edge, suffixes[edge[0]])
            for edge in edges
            if edge[0] in suffixes
        )
        for _, pools, rate, drag in heapq.merge(*candidates):
            if selector.takes(rate, drag, pools):
                selected.append((selector.token, selector.amount, rate, drag, pools))
    return pa.Table.from_struct_array(pa.array(selected, pa.struct(_ROUTE_SCHEMA)))


def _select_hub_routes(search_results: DataFrame) -> DataFrame:
    """Select routes for hubs in a single pass over candidates sorted by Spark."""
    candidates = search_results.filter("offers IS NOT NULL").select(
        "token", "amount", "hops", "offers"
    )
    return (
        candidates.mapInArrow(_unpack_candidates, _ROUTE_DDL)
        .repartition("token")
        .sortWithinPartitions(
            "token", expr("-(rate * amount / (1 + drag * amount))"), "pools"
        )
        .mapInArrow(_select_from_sorted_candidates, _ROUTE_DDL)
    )


def _unpack_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for token, amount, hops, candidates in zip(*batch.columns):
            routes = np.frombuffer(
                candidates.as_buffer(), _make_route_dtype(hops.as_py())
            )
            pools = pa.FixedSizeListArray.from_arrays(
                routes["path"][:, 1::2].ravel(), hops.as_py()
            )
            order_columns = (pa.repeat(value, len(routes)) for value in (token, amount))
            yield pa.record_batch(
                [*order_columns, routes["rate"], routes["drag"], pools], _ROUTE_SCHEMA
            )


def _select_from_sorted_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    selector = None
    for batch in batches:
        *scalar_columns, pools = batch.columns
        pool_ids = pools.values.to_numpy().tolist()
        offsets = pools.offsets.to_numpy().tolist()
        routes = zip(
            *(column.to_numpy().tolist() for column in scalar_columns),
            pairwise(offsets),
        )
        is_selected = []
        for token, amount, rate, drag, (start, end) in routes:
            if selector is None or selector.token != token:
                selector = _RouteSelector(token, amount)
            is_selected.append(selector.takes(rate, drag, pool_ids[start:end]))
        yield batch.filter(pa.array(is_selected, pa.bool_()))
