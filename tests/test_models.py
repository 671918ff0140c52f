"""Tests that compare models with simple baselines on held-out data and check for data leakage."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from dexloom import Tables, plain_sql
from dexloom.config import BUILD_TIME, DAY, TRAINING_CUTOFF
from dexloom.models import anomalies, base, next_day, recommendations, segments
from dexloom.sources.files import load_json
from tests.compare import assert_same_rows, to_records, run_sql
from tests.samples import NATIVE, G, make_df, make_swap, write_tables

HISTORY_FILTER = f"created_at < {TRAINING_CUTOFF}"
NEXT_DAY_FILTER = (
    f"created_at >= {TRAINING_CUTOFF} AND created_at < {TRAINING_CUTOFF + DAY}"
)
TOKEN_SIDES_SUBQUERY = f"({plain_sql.statement('token_sides')})"


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def get_traded_tokens(data_dir: str, time_filter: str) -> dict[str, set]:
    tokens_by_trader = defaultdict(set)
    sql = f"SELECT sender, token FROM {TOKEN_SIDES_SUBQUERY} WHERE {time_filter} AND sender IS NOT NULL"
    for trader, token in run_sql(data_dir, sql).fetchall():
        tokens_by_trader[trader].add(token)
    return tokens_by_trader


def test_segments_are_compact_and_model_can_be_reloaded(
    spark, large_sample_dir, tmp_path
):
    result_df = segments.trader_segments(spark, large_sample_dir, str(tmp_path))
    traders = result_df.toPandas().sort_values(["swaps", "trader"])
    log_features = np.log1p(traders[list(segments.PROFILE_FEATURES)].to_numpy(float))
    points = (log_features - log_features.mean(0)) / log_features.std(0)

    def squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array([points[labels == label].mean(0) for label in range(4)])
        return ((points[:, None] - centroids) ** 2).sum(2)

    idx = np.arange(len(points))
    clusters = traders["segment"].to_numpy()
    quartiles = idx * 4 // len(points)
    assert (squared_distances(clusters).argmin(1) == clusters).mean() >= 0.95
    assert (
        squared_distances(clusters)[idx, clusters].sum()
        < squared_distances(quartiles)[idx, quartiles].sum()
    )
    loaded_model = segments.SegmentModel(**load_json(spark, f"{tmp_path}/model"))
    assert_same_rows(loaded_model.assign(result_df.drop("segment")), result_df)


def test_trader_profiles_match_sql_on_edge_cases(spark, odd_dir):
    sql = f"""
        SELECT sender AS trader, count(*) AS swaps,
            list_unique(flatten(list([src_token, dst_token]))) AS tokens,
            count(DISTINCT created_at // 86400) AS active_days,
            sum(if(src_token = '{NATIVE}' AND src_amount > 0, src_amount, 0)
                + if(dst_token = '{NATIVE}' AND dst_amount > 0, dst_amount, 0)) / 1e9
                AS volume_native
        FROM exchange_event WHERE sender IS NOT NULL GROUP BY sender"""
    profiles_df = segments.trader_segments(spark, odd_dir).drop("segment")
    assert_same_rows(profiles_df, to_records(run_sql(odd_dir, sql)))


def test_return_model_beats_recency_baseline_and_can_be_reloaded(
    spark, large_sample_dir, tmp_path
):
    result_df = next_day.trader_return_model(
        spark, large_sample_dir, model_dir=str(tmp_path)
    )
    traders = result_df.toPandas()
    auc = area_under_roc(traders["probability"], traders["came_back"])
    assert auc > area_under_roc(-traders["idle_seconds"], traders["came_back"])
    metrics = load_json(spark, f"{tmp_path}/quality")
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)
    loaded_model = base.LinearModel(**load_json(spark, f"{tmp_path}/model"))
    daily_df = base.count_daily_events(
        Tables(spark, large_sample_dir).swaps, "sender", TRAINING_CUTOFF
    )
    assert_same_rows(
        next_day.predict_return_probability(loaded_model, daily_df), result_df
    )


def test_forecast_beats_previous_day_baseline(spark, large_sample_dir, tmp_path):
    result_df = next_day.token_activity_forecast(
        spark, large_sample_dir, model_dir=str(tmp_path)
    )
    log_counts = np.log1p(result_df.toPandas().set_index("token"))
    msle = (log_counts.sub(log_counts["actual_swaps"], axis=0) ** 2).mean()
    assert msle["forecast"] <= 0.9 * msle["previous_swaps"]
    metrics = load_json(spark, f"{tmp_path}/quality")
    assert metrics["mean_squared_log_error"] == pytest.approx(msle["forecast"])


def test_activity_columns_in_predictions_match_sql(spark, odd_dir):
    traders_sql = f"""
        SELECT sender AS trader, count(*) FILTER ({HISTORY_FILTER}) AS past_swaps,
            {TRAINING_CUTOFF} - max(created_at) FILTER ({HISTORY_FILTER}) AS idle_seconds,
            bool_or({NEXT_DAY_FILTER}) AS came_back
        FROM exchange_event WHERE sender IS NOT NULL GROUP BY sender HAVING past_swaps > 0"""
    predictions_df = next_day.trader_return_model(spark, odd_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    assert_same_rows(
        predictions_df.drop("probability"), to_records(run_sql(odd_dir, traders_sql))
    )
    tokens_sql = f"""
        SELECT token, count(*) FILTER ({NEXT_DAY_FILTER}) AS actual_swaps,
            count(*) FILTER ({HISTORY_FILTER} AND created_at >= {TRAINING_CUTOFF - DAY}) AS previous_swaps
        FROM {TOKEN_SIDES_SUBQUERY} GROUP BY token HAVING bool_or({HISTORY_FILTER})"""
    forecasts_df = next_day.token_activity_forecast(spark, odd_dir)
    forecasts_df = forecasts_df.where("forecast BETWEEN 0 AND 1e18")
    assert_same_rows(
        forecasts_df.drop("forecast"), to_records(run_sql(odd_dir, tokens_sql))
    )


def test_recommendation_hits_are_comparable_to_popularity_baseline(
    spark, large_sample_dir, tmp_path
):
    past_tokens = get_traded_tokens(large_sample_dir, HISTORY_FILTER)
    next_day_tokens = get_traded_tokens(large_sample_dir, NEXT_DAY_FILTER)
    trader_counts = Counter(
        token for tokens in past_tokens.values() for token in tokens
    )
    popular_tokens = sorted(
        trader_counts, key=lambda token: (-trader_counts[token], token)
    )
    baseline_hits = sum(
        token in next_day_tokens[trader]
        for trader, tokens in past_tokens.items()
        for token in [token for token in popular_tokens if token not in tokens][:5]
    )
    result_df = recommendations.token_recommendations(
        spark, large_sample_dir, model_dir=str(tmp_path)
    )
    hits = sum(row.token in next_day_tokens[row.trader] for row in result_df.collect())
    assert hits >= 0.9 * baseline_hits
    assert load_json(spark, f"{tmp_path}/quality")["hits"] == hits


def test_recommends_up_to_five_untraded_tokens_per_trader(spark, odd_tables, tmp_path):
    swaps = [
        *odd_tables["exchange_event"],
        make_swap("s", 0, "no tokens", None, 1, None, 1),
    ]
    data_dir = write_tables(tmp_path, exchange_event=swaps)
    past_tokens = get_traded_tokens(data_dir, HISTORY_FILTER) | {"no tokens": set()}
    recs_by_trader = defaultdict(list)
    for row in sorted(recommendations.token_recommendations(spark, data_dir).collect()):
        recs_by_trader[row.trader].append(row)
    for trader, tokens in past_tokens.items():
        rows, untraded = (
            recs_by_trader[trader],
            set().union(*past_tokens.values()) - tokens,
        )
        assert [row.suggestion_rank for row in rows] == list(
            range(1, min(5, len(untraded)) + 1)
        )
        assert len({row.token for row in rows} & untraded) == len(rows)
        assert rows == sorted(rows, key=lambda row: (-row.score, row.token))


def test_recommendations_depend_on_trader_history(spark, tmp_path):
    swaps = [
        make_swap(f"{a}{n}", n, f"{a}{n}", a, 1, b, 1)
        for a, b in ("AB", "XY")
        for n in range(20)
    ]
    swaps += [
        make_swap(token, 0, f"fan of {token}", token, 1, token, 1) for token in "AX"
    ]
    result_df = recommendations.token_recommendations(
        spark, write_tables(tmp_path, exchange_event=swaps)
    )
    top_tokens = {
        row.trader: row.token
        for row in result_df.where("suggestion_rank = 1").collect()
    }
    assert (top_tokens["fan of A"], top_tokens["fan of X"]) == ("B", "Y")


def get_recommended_tokens(
    spark, data_dir, swaps: list[dict], trader: str
) -> list[str]:
    result_df = recommendations.token_recommendations(
        spark, write_tables(data_dir, exchange_event=swaps)
    )
    return [row.token for row in sorted(result_df.collect()) if row.trader == trader]


def test_oldest_traded_token_contributes_to_recommendations(spark, tmp_path):
    swaps = [
        make_swap(f"{a}{n}", n, f"{a}{n}", a, 1, b, 1)
        for a, b in ("AB", "XY")
        for n in range(20)
    ]
    swaps += [
        make_swap(token, n, "fan", token, 1, token, 1)
        for n, token in enumerate("Xpqrs")
    ]
    assert get_recommended_tokens(spark, tmp_path, swaps, "fan")[0] == "Y"


def test_finds_candidate_ranked_below_many_already_traded_tokens(spark, tmp_path):
    similar_tokens = [f"n{n:02}" for n in range(50)]
    swaps = [
        make_swap(f"{t}{n}", 0, f"{t}{n}", "hub", 1, t, 1)
        for t in similar_tokens
        for n in range(3)
    ]
    swaps += [
        make_swap(f"far{n}", 0, f"far{n}", "hub", 1, "voted", 1) for n in range(2)
    ]
    swaps += [
        make_swap(f"other{n}", 0, f"other{n}", "plain", 1, None, 1) for n in range(2)
    ]
    swaps += [
        make_swap(token, 0, "fan", token, 1, None, 1)
        for token in ["hub", *similar_tokens]
    ]
    assert get_recommended_tokens(spark, tmp_path, swaps, "fan") == ["voted", "plain"]


def test_recommendation_ties_break_by_token_ascending(spark, tmp_path):
    swaps = [make_swap(f"s{n}", 0, f"u{n}", f"t{n:02}", 1, None, 1) for n in range(40)]
    assert get_recommended_tokens(spark, tmp_path, swaps, "u2") == [
        "t00",
        "t01",
        "t03",
        "t04",
        "t05",
    ]


def test_builds_examples_for_each_training_day(spark):
    day_offsets = [("a", -400), ("a", -400), ("b", -9), ("a", -3), ("a", -2), ("b", 0)]
    events = [(key, TRAINING_CUTOFF + offset * DAY) for key, offset in day_offsets]
    daily_df = base.count_daily_events(
        make_df(spark, events, "k string, created_at long"), "k", TRAINING_CUTOFF
    )
    examples_df = base.build_activity_features(
        daily_df, "k", base.get_training_days(daily_df)
    ).select(
        "k",
        "today",
        "events",
        "last_day",
        "last_3_days",
        "all_days",
        "active_days",
        "known_days",
    )
    assert sorted(examples_df.collect()) == [
        ("a", -9, 0, 0, 0, 2, 1, 391),
        ("a", -3, 1, 0, 0, 2, 1, 397),
        ("a", -2, 1, 1, 1, 3, 2, 398),
        ("b", -3, 0, 0, 0, 1, 1, 6),
        ("b", -2, 0, 0, 0, 1, 1, 7),
    ]


@pytest.mark.parametrize(
    "query",
    [
        next_day.trader_return_model,
        next_day.token_activity_forecast,
        recommendations.token_recommendations,
    ],
)
def test_swaps_after_cutoff_do_not_affect_predictions(
    spark, odd_tables, odd_dir, tmp_path, query
):
    training_swaps = [
        s
        for s in odd_tables["exchange_event"]
        if 0 < (s["created_at"] or 0) < TRAINING_CUTOFF
    ]
    training_only_df = query(
        spark, write_tables(tmp_path, exchange_event=training_swaps)
    )
    label_cols = ("came_back", "actual_swaps")
    assert_same_rows(
        training_only_df.drop(*label_cols), query(spark, odd_dir).drop(*label_cols)
    )


def test_flags_injected_anomalies(spark, tmp_path):
    rng = random.Random(0)
    amounts = [int(rng.lognormvariate(0, 1) * G) for _ in range(300)]
    swaps = [
        make_swap(
            f"s{n}",
            BUILD_TIME - rng.randrange(DAY),
            "u",
            NATIVE,
            amount,
            "A",
            amount * 199 // 100,
        )
        for n, amount in enumerate(amounts)
    ]
    swaps += [
        make_swap("overpaid", BUILD_TIME - 2, "u", NATIVE, G, "A", G),
        make_swap("dust", BUILD_TIME - 1, "u", NATIVE, 100, "A", 199),
        make_swap("blank", None, None, None, None, None, None),
    ]
    initial_sync = {
        "id": "opening",
        "created_at": 0,
        "reserve0": 10**6 * G,
        "reserve1": 2 * 10**6 * G,
    }
    data_dir = write_tables(
        tmp_path,
        exchange_event=swaps,
        sync_event=[initial_sync],
        chain_messages=[
            {"id": row["id"], "src": "p", "created_lt": 0}
            for row in [initial_sync, *swaps]
        ],
        dex_pair=[{"id": "p", "token0": NATIVE, "token1": "A"}],
    )
    scored_swaps = anomalies.swap_anomalies(spark, data_dir).collect()
    assert sorted(row.id for row in scored_swaps) == sorted(row["id"] for row in swaps)
    assert {row.id for row in scored_swaps if row.is_flagged} == {"overpaid", "dust"}
