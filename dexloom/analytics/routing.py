"""Reports on the token graph formed by pools: arbitrage, multi-hop prices and order routing."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    min_by,
    row_number,
    size,
    sqrt,
    struct,
    when,
)

from dexloom.config import MARKET, Market
from dexloom.functions.amounts import (
    as_double,
    zero_if_null,
    safe_divide,
    to_whole_tokens,
)
from dexloom.operators import graphs, pools, prices
from dexloom.operators.frames import first_per_key, join_skewed
from dexloom.operators.ordered import CUMULATIVE_FRAME
from dexloom.operators.routes import find_disjoint_routes
from dexloom.sources.scratch import materialize
from dexloom.sources.tables import Tables

DEFAULT_FEE = 0.003


def triangular_arbitrage(
    spark: SparkSession, data_dir: str, min_gain: float = 1.01
) -> DataFrame:
    """Find three-token cycles whose best current rates return more than `min_gain` times the input.

    Each edge is directed toward its higher-degree token. A triangle is then a two-edge path plus
    its closing edge, and no path passes through a hub such as the native token.
    """
    tables = Tables(spark, data_dir)

    def select_best_hop(rate_expr: str, source_col: str) -> Column:
        hop = struct(
            col(source_col).alias("token"), "pool", expr(rate_expr).alias("rate")
        )
        return min_by(hop, struct(-expr(rate_expr), "pool"))

    edges = materialize(
        pools.get_tradable_directions(tables.pairs, tables.syncs)
        .filter("token < other")
        .groupBy("token", "other")
        .agg(
            select_best_hop("other_reserve / reserve", "token").alias("there"),
            select_best_hop("reserve / other_reserve", "other").alias("back"),
        )
    )
    degrees = (
        edges.selectExpr("explode(array(token, other)) AS token")
        .groupBy("token")
        .count()
    )
    edges_with_degrees = join_skewed(edges, degrees.toDF("token", "partners"), "token")
    edges_with_degrees = join_skewed(
        edges_with_degrees, degrees.toDF("other", "other_partners"), "other"
    )
    oriented_edges = materialize(
        edges_with_degrees.selectExpr(
            "if(partners <= other_partners, there, back) AS up",
            "if(partners <= other_partners, back, there) AS down",
        ).selectExpr("up.token AS lower", "down.token AS upper", "up", "down")
    )
    triangles = (
        oriented_edges.toDF("x", "y", "xy", "yx")
        .join(oriented_edges.toDF("y", "z", "yz", "zy"), "y")
        .join(oriented_edges.toDF("x", "z", "xz", "zx"), ["x", "z"])
    )
    rotations = """stack(6, xy, yz, zx, yz, zx, xy, zx, xy, yz,
                            xz, zy, yx, zy, yx, xz, yx, xz, zy) AS (a, b, c)"""
    return (
        triangles.selectExpr(rotations)
        .filter("a.token < least(b.token, c.token)")
        .selectExpr(
            "a.token AS token_a",
            "b.token AS token_b",
            "c.token AS token_c",
            "a.pool AS pool_ab",
            "b.pool AS pool_bc",
            "c.pool AS pool_ca",
            "a.rate * b.rate * c.rate AS gain",
        )
        .filter(col("gain") > min_gain)
    )


def multi_hop_prices(
    spark: SparkSession, data_dir: str, market: Market = MARKET
) -> DataFrame:
    """Price every token reachable from the native token through any number of pools.

    Prices propagate breadth-first. Each token is priced from the deepest pool that connects it
    to a token one hop closer to the native token.
    """
    tables = Tables(spark, data_dir)
    native_price = spark.range(1).select(
        lit(market.native_token).alias("token"),
        lit(0).alias("hops"),
        expr("string(NULL) AS via_pool"),
        lit(1.0).alias("price_raw"),
    )
    edges = materialize(pools.get_tradable_directions(tables.pairs, tables.syncs))

    def price_next_hop(frontier: DataFrame) -> DataFrame:
        candidates = edges.join(
            frontier.selectExpr("token AS other", "hops", "price_raw"), "other"
        )
        candidates = candidates.withColumn(
            "depth", col("other_reserve") * col("price_raw")
        )
        return first_per_key(candidates, ["token"], [-col("depth"), "pool"]).selectExpr(
            "token",
            "hops + 1 AS hops",
            "pool AS via_pool",
            "depth / reserve AS price_raw",
        )

    raw_prices = graphs.breadth_first_search(native_price, "token", price_next_hop)
    return prices.with_unit_price(raw_prices, tables.tokens, market)


def best_execution_routes(
    spark: SparkSession, data_dir: str, market: Market = MARKET
) -> DataFrame:
    """Split a sell order for each token across pools and hops to maximize native token output.

    The order size is the token's largest sale so far, or 1% of its largest pool reserve if it has
    never been sold. Use `plan_sales` for custom amounts.
    """
    tables = Tables(spark, data_dir)
    sales = tables.swaps.filter("src_amount > 0").selectExpr(
        "src_token AS token",
        "dst_token AS other",
        "src_amount",
        "pool_fee",
        "beneficiary_fee",
    )
    fee_rate = safe_divide(
        as_double("pool_fee") + zero_if_null(as_double("beneficiary_fee")), "src_amount"
    )
    sale_stats = sales.groupBy("token", "other").agg(
        avg(when((fee_rate >= 0) & (fee_rate < 1), fee_rate)).alias("fee"),
        F.max(as_double("src_amount")).alias("largest_sale"),
    )
    edges = materialize(
        pools.get_tradable_directions(tables.pairs, tables.syncs)
        .join(sale_stats, ["token", "other"], "left")
        .fillna(DEFAULT_FEE, ["fee"])
    )
    orders = edges.groupBy("token").agg(
        expr("coalesce(max(largest_sale), max(reserve) / 100) AS amount")
    )
    return plan_sales(orders, edges, market)


def plan_sales(orders: DataFrame, edges: DataFrame, market: Market) -> DataFrame:
    """Split each order (token, amount) across routes to the native token.

    `edges` is the output of `pools.get_tradable_directions` with a `fee` column. Like a single
    constant-product pool, a chain of them returns `rate * x / (1 + drag * x)` for input x. Across
    pool-disjoint routes, the optimal split equalizes marginal rates and has a closed form.

    Each of a token's pools is tried as the first hop, followed by the other token's non-dominated
    routes. The split is optimal for the selected routes, but overlapping routes might yield more.

    Returns one row per token and route used, with its input (smallest units) and output (whole
    native tokens), plus the order's total output and the output of its best single route.
    """
    non_native_edges = edges.filter(col("token") != market.native_token)
    routes = find_disjoint_routes(
        non_native_edges.join(orders, "token", "left"), market.native_token
    )
    token_window = Window.partitionBy("token")
    cumulative_window = token_window.orderBy(desc("rate"), "pools").rowsBetween(
        *CUMULATIVE_FRAME
    )
    # The square root of the common marginal rate, assuming this route and all better ones are used.
    sqrt_marginal_rate = F.sum(sqrt("rate") / col("drag")).over(cumulative_window) / (
        col("amount") + F.sum(1 / col("drag")).over(cumulative_window)
    )
    # For tiny orders, rounding can zero out even the best route, so give it a minimum weight.
    min_weight = when(
        count("*").over(cumulative_window) == 1, col("amount") * 1e-12
    ).otherwise(0.0)
    allocations = (
        routes.withColumn("level", sqrt_marginal_rate)
        .withColumn("level", F.max("level").over(token_window))
        .withColumn(
            "weight", greatest(expr("(sqrt(rate) / level - 1) / drag"), min_weight)
        )
        .withColumn("share", col("weight") / F.sum("weight").over(token_window))
        .withColumn("single", F.max(_amount_out(col("amount"))).over(token_window))
        .filter("share > 0")
        .withColumn("amount_in", expr("share * amount"))
        .withColumn(
            "native_out",
            to_whole_tokens(_amount_out(col("amount_in")), market.native_decimals),
        )
    )
    return allocations.select(
        "token",
        row_number()
        .over(token_window.orderBy(desc("share"), "pools"))
        .alias("route_no"),
        size("pools").alias("hops"),
        array_join("pools", " > ").alias("pools"),
        "share",
        "amount_in",
        "native_out",
        F.sum("native_out").over(token_window).alias("total_native_out"),
        to_whole_tokens("single", market.native_decimals).alias(
            "single_route_native_out"
        ),
    )


def _amount_out(amount_in: Column) -> Column:
    return col("rate") * amount_in / (1 + col("drag") * amount_in)
