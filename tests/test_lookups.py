"""Test fetching missing lookup responses. Services are stubbed, so no test uses the network."""

import io
import json
from urllib.error import HTTPError

import pytest

from dexloom import Tables, Warehouse, plain_sql
from dexloom.plans import ingest, lookups
from dexloom.sources import services
from dexloom.sources.schemas import DECODE_QUEUE
from dexloom.sources.services import CallPolicy, HttpClient
from dexloom.streaming import indexing
from tests import samples
from tests.compare import run_sql

NO_BACKOFF_POLICY = CallPolicy(tasks=2, attempts=3, backoff_seconds=0.0)


def test_transient_failures_are_retried_until_success():
    outcomes = iter([TimeoutError(), (429, "slow down"), (200, "roots")])

    def stub_client(_service, _key):
        outcome = next(outcomes)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    result = services.call_with_retries(stub_client, NO_BACKOFF_POLICY, "pool", "p")
    assert result[:6] == ("pool", "p", 3, 200, "roots", None)


def test_http_client_encodes_requests_and_returns_error_responses(monkeypatch):
    client = HttpClient(
        "http://a.test/{key}", "http://b.test/graphql", "http://c.test/{key}/roots"
    )
    assert client.request("pool", "0:a/b").full_url == "http://c.test/0:a%2Fb/roots"
    assert json.loads(client.request("token", '"').data)["variables"] == {
        "address": '"'
    }

    def raise_http_error(request, timeout):
        raise HTTPError(
            request.full_url, 502, f"after {timeout}", {}, io.BytesIO(b"down")
        )

    monkeypatch.setattr(services, "urlopen", raise_http_error)
    assert client("payload", "m") == (502, "down")


def test_fetched_responses_populate_tables_and_are_not_refetched(spark, tmp_path):
    responses = {
        "swap": json.dumps(samples.make_swap_event()),
        "sync": json.dumps(samples.sync_event()),
        "A": json.dumps(samples.make_token_response("A")),
        "pool": json.dumps(samples.make_pool_response("A", "B")),
    }

    def stub_client(_service, key):
        return (200, responses[key]) if key in responses else (503, None)

    data_dir = samples.write_tables(
        tmp_path,
        message_feed=samples.make_feed_rows(
            *map(samples.make_message, ["swap", "swap", "sync", "down", "old"])
        ),
        decoded_payloads=[{"id": "old", "status": 204}],
        token_lookup=samples.make_response_rows(("A", {"ft": {"token": None}})),
        tokens_info=[{"id": samples.NATIVE}],
    )
    warehouse = Warehouse.trial(spark, data_dir)
    feed_df = Tables(spark, data_dir).feed
    calls_df = lookups.fetch_missing(warehouse, feed_df, stub_client, NO_BACKOFF_POLICY)
    assert sorted(
        (row.key, row.attempts, row.landed) for row in calls_df.collect()
    ) == [
        ("A", 1, True),
        ("down", 3, False),
        ("pool", 1, True),
        ("swap", 1, True),
        ("sync", 1, True),
    ]
    rerun_calls_df = lookups.fetch_missing(
        warehouse, feed_df, stub_client, NO_BACKOFF_POLICY
    )
    assert [row.key for row in rerun_calls_df.collect()] == ["down"]

    ingest.ingest(warehouse, feed_df)
    assert {row.id for row in warehouse.tokens.read().collect()} == {
        samples.NATIVE,
        "A",
    }
    assert warehouse.pairs.read().select("id", "sync_id").collect() == [
        ("pool", "sync")
    ]


def test_fetch_pending_unblocks_pending_decoder_messages(spark, tmp_path):
    responses = {
        "sync": samples.sync_event(),
        "pool": samples.make_pool_response("A", "B"),
    }
    data_dir = samples.write_tables(
        tmp_path, chain_messages=[{"id": "sync", "src": "pool"}]
    )
    warehouse = Warehouse.trial(spark, data_dir)
    indexing.decode_deliveries(
        warehouse, samples.make_df(spark, [(1, "sync")], DECODE_QUEUE)
    )

    calls_df = lookups.fetch_pending(
        warehouse, lambda _, key: (200, json.dumps(responses[key]))
    )
    assert sorted(row.key for row in calls_df.collect()) == ["pool", "sync"]
    indexing.retry_pending(warehouse)
    assert warehouse.pending.read().isEmpty()
    assert warehouse.pairs.read().select("id", "token1").collect() == [("pool", "B")]


@pytest.mark.parametrize("status", [401, 403, 404])
def test_client_error_is_not_stored_and_key_is_refetched(spark, tmp_path, status):
    data_dir = samples.write_tables(
        tmp_path, message_feed=samples.make_feed_rows(samples.make_message("m"))
    )
    warehouse = Warehouse.trial(spark, data_dir)
    feed_df = Tables(spark, data_dir).feed
    (failed_call,) = lookups.fetch_missing(
        warehouse, feed_df, lambda *_: (status, "no")
    ).collect()
    assert (failed_call.attempts, failed_call.error, failed_call.landed) == (
        1,
        f"HTTP {status}",
        False,
    )
    lookups.fetch_missing(warehouse, feed_df, lambda *_: (204, None))
    assert warehouse.payloads.read().collect() == [("m", 204, None)]


def test_recorded_responses_are_replayed_in_order(spark, sample_dir):
    sql = """SELECT (service, lookup_key), list(status ORDER BY reply_id)
        FROM service_replies GROUP BY 1"""
    statuses = dict(run_sql(sample_dir, sql).fetchall())
    calls = lookups.fetch_missing_lookups(spark, sample_dir).collect()
    missing = run_sql(sample_dir, plain_sql.statement("missing_lookups")).fetchall()
    assert set(missing) <= {call[:2] for call in calls}
    assert any(call.landed and call.attempts > 1 for call in calls)
    for call in calls:
        *retried_statuses, final_status = [*statuses.get(call[:2], []), *[None] * 4][
            : call.attempts
        ]
        assert set(retried_statuses) <= {None, 429, 500, 502, 503}
        assert call.landed == (final_status in (200, 204))
        assert call.attempts == 4 or final_status in (200, 204, 401, 403, 404)


def test_recover_missed_is_idempotent_and_does_not_update_pairs(spark, tmp_path):
    responses = [
        ("swap", 503, None),
        ("swap", 200, json.dumps(samples.make_swap_event())),
        ("shut", 403, ""),
    ]
    message_ids = ["swap", "sync", "note", "broken", "shut", "stored"]
    data_dir = samples.write_tables(
        tmp_path,
        chain_messages=[
            {"id": id, "src": "pool", "msg_type": "ExtOut"} for id in message_ids
        ],
        sync_event=[{"id": "stored"}],
        dex_pair=[{"id": "pool", "sync_id": "stored"}],
        decoded_payloads=samples.make_payload_rows(
            sync=samples.sync_event(),
            note=samples.make_event("Note", {}),
            broken=samples.make_swap_event(fees=[]),
        ),
        service_replies=[
            {
                "reply_id": n,
                "service": "payload",
                "lookup_key": key,
                "status": status,
                "body": body,
            }
            for n, (key, status, body) in enumerate(responses)
        ],
    )
    warehouse = Warehouse.trial(spark, data_dir)
    replay_client = services.RecordedResponses(Tables(spark, data_dir).replies)
    outcomes_df = lookups.recover_missed(warehouse, replay_client, NO_BACKOFF_POLICY)
    assert sorted(
        outcomes_df.select("id", "outcome", "dst_token", "reserve0").collect()
    ) == [
        ("broken", "not_event", None, None),
        ("note", "other_event", None, None),
        ("shut", "unanswered", None, None),
        ("swap", "swap", "A", None),
        ("sync", "sync", None, 25),
    ]
    assert (
        lookups.recover_missed(warehouse, replay_client, NO_BACKOFF_POLICY).count() == 3
    )
    tables = (
        warehouse.events,
        warehouse.swaps,
        warehouse.syncs,
        warehouse.payload_rejects,
    )
    assert [table.read().count() for table in tables] == [3, 1, 2, 1]
    assert warehouse.pairs.read().first().sync_id == "stored"
