"""Test batch ingestion: rejected records, rejection reasons and idempotency."""

import json

import pytest

from dexloom import Tables, Warehouse
from dexloom.config import FEED_BUILD_TIME
from dexloom.plans import ingest, ingest_steps, marts
from dexloom.session import REQUIRED_SETTINGS
from dexloom.sources.store import InsertOnlyTable
from dexloom.streaming import indexing
from tests import samples
from tests.compare import assert_matches_sql, assert_same_rows, to_records
from tests.samples import (
    make_event,
    make_message,
    make_swap_event,
    sync_event,
    write_tables,
)


def without_key(document: dict, key: str) -> dict:
    return {name: value for name, value in document.items() if name != key}


def test_rejected_record_reports_first_validation_error(spark, tmp_path):
    # Synthetic records, deliberately corrupted.
    cases = [
        (make_message("m", memo="extra keys are harmless", src=None), None),
        (None, "bad_json"),
        ("[]", "bad_json"),
        (json.dumps(make_message("m")) + ',"end of document"', "bad_json"),
        (json.dumps(make_message("m")) + ",0]", "bad_json"),
        (json.dumps(make_message("m"))[:-5], "bad_json"),
        (make_message("m")["messages"], "no_envelope"),
        ({"messages": [make_message("m")["messages"]]}, "no_envelope"),
        (
            {"messages": without_key(make_message(None)["messages"], "bounce")},
            "missing_key",
        ),
        (make_message(None, created_at="soon"), "null_id"),
        (make_message("m", created_at=1.0, value="0x1g"), "bad_type"),
        (make_message("m", value=31), "bad_type"),
        (make_message("m", bounce="true"), "bad_type"),
        (make_message("m", value="0xffffffffffffffff"), "bad_hex"),
    ]
    feed_rows = samples.make_feed_rows(*(document for document, _ in cases))
    expected = [
        {"seq": row["seq"], "reason": reason, "body": row["body"]}
        for row, (_, reason) in zip(feed_rows, cases)
        if reason
    ]
    assert_same_rows(
        ingest.feed_rejects(spark, write_tables(tmp_path, message_feed=feed_rows)),
        expected,
    )


def test_rejected_event_reports_first_validation_error(spark, tmp_path):
    fee = make_swap_event()["tokens"]["fees"][0]
    # Synthetic payloads, deliberately corrupted.
    cases = [
        (make_swap_event(sender=None, spentAmount=None), None),
        (sync_event(reserves=["1", "2", "ignored"]), None),
        (make_event("exchange", "any other name may hold anything"), None),
        (make_swap_event(fees=[]) | {"headers": {"time": "1"}}, "headers"),
        (make_swap_event() | {"headers": []}, "headers"),
        (without_key(sync_event(), "function_id"), "envelope"),
        (make_event(5, {}), "envelope"),
        (make_swap_event(fees=[fee, fee]), "fee_count"),
        (make_event("Exchange", None), "fee_count"),
        (sync_event(reserves=["1"]), "reserve_count"),
        (make_swap_event(fees=[None]), "bad_field"),
        (make_swap_event(spentAmount=5), "bad_field"),
        (sync_event(lp_supply=None), "bad_field"),
    ]
    payloads = samples.make_payload_rows(
        **{f"m{n}": document for n, (document, _) in enumerate(cases)}
    )
    rejected_df = ingest.payload_violations(
        spark, write_tables(tmp_path, decoded_payloads=payloads * 2)
    )
    expected = [
        {"id": f"m{n}", "reason": reason}
        for n, (_, reason) in enumerate(cases)
        if reason
    ]
    assert_same_rows(rejected_df.drop("body"), expected)


def test_event_data_preserves_non_envelope_fields(spark, tmp_path):
    content = {
        "tokens": {"name": "雲", "list": [1, None, {"headers": 2.5}]},
        "extra": None,
    }
    data_dir = write_tables(
        tmp_path,
        message_feed=samples.make_feed_rows(make_message("m")),
        decoded_payloads=samples.make_payload_rows(m=make_event("Note", **content)),
    )
    assert (
        json.loads(ingest_steps.chain_events(spark, data_dir).first().event_data)
        == content
    )


def test_upsert_pairs_uses_last_delivery_and_first_valid_response(spark, tmp_path):
    old_message = make_message("old", created_at=1)
    new_message = make_message("new", created_at=2)
    data_dir = write_tables(
        tmp_path,
        message_feed=samples.make_feed_rows(
            old_message,
            new_message,
            old_message,
            make_message("lost", src="unanswered"),
        ),
        decoded_payloads=samples.make_payload_rows(
            old=sync_event(), new=sync_event(), lost=sync_event()
        ),
        pool_lookup=samples.make_response_rows(
            ("unanswered", "contract call failed"),
            ("pool", {"roots": ["one root"], "lp": {"_address": "lp"}}),
            ("pool", samples.make_pool_response("A", "B") | {"roots": ["C", "D"]}),
            ("pool", samples.make_pool_response("E", "F")),
        ),
    )
    assert ingest.upsert_pairs(spark, data_dir).collect() == [
        ("pool", "A", "B", "lp", "old")
    ]


def test_out_of_range_timestamp_does_not_fail_job(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        message_feed=samples.make_feed_rows(make_message("m", created_at=2**63 - 1)),
        decoded_payloads=samples.make_payload_rows(m=make_swap_event()),
    )
    assert ingest.ingest_swaps(spark, data_dir).first().created_at == 2**63 - 1


def test_large_integers_keep_full_precision(spark, tmp_path):
    max_uint256 = 2**256 - 1
    note = 'says "1, 2\\" and :' + "9" * 50
    content = {
        "tokens": {"list": [-max_uint256, 7, 0.5, {"deep": max_uint256}], "note": note},
        "top": max_uint256,
    }
    message = make_message("m", value=max_uint256)
    data_dir = write_tables(
        tmp_path,
        message_feed=samples.make_feed_rows(message),
        decoded_payloads=samples.make_payload_rows(m=make_event("Note", **content)),
    )
    assert (
        json.loads(ingest_steps.strip_envelope(spark, data_dir).first().event_data)
        == content
    )
    assert (
        json.loads(indexing.publish_feed(spark, data_dir).first().published) == message
    )


def test_duplicate_extra_key_is_accepted_regardless_of_session_config(spark, tmp_path):
    other_session = spark.newSession()
    for key in REQUIRED_SETTINGS:
        other_session.conf.set(key, "false")
    body = '{"memo": 1, "memo": 2, ' + json.dumps(make_message("m"))[1:]
    data_dir = write_tables(tmp_path, message_feed=samples.make_feed_rows(body))
    assert ingest.feed_rejects(other_session, data_dir).isEmpty()


def test_late_arriving_payload_is_ingested_on_retry(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, message_feed=samples.make_feed_rows(make_message("m"))
    )
    warehouse = Warehouse.trial(spark, data_dir)
    ingest.ingest(warehouse, Tables(spark, data_dir).feed)
    pending_files = warehouse.pending.read().inputFiles()
    indexing.retry_pending(warehouse)
    assert warehouse.pending.read().inputFiles() == pending_files

    samples.append_table_file(
        data_dir, "decoded_payloads", samples.make_payload_rows(m=make_swap_event())
    )
    indexing.retry_pending(warehouse)
    assert [row.id for row in warehouse.swaps.read().collect()] == ["m"]
    assert warehouse.pending.read().isEmpty()


def test_batch_writes_payload_index_and_quarantine_only_when_needed(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        message_feed=samples.make_feed_rows(
            make_message("sound"), make_message("broken")
        ),
        decoded_payloads=samples.make_payload_rows(
            sound=make_swap_event(), broken=make_swap_event(fees=[])
        ),
    )
    warehouse = Warehouse.trial(spark, data_dir)
    feed_df = Tables(spark, data_dir).feed
    ingest.ingest(warehouse, feed_df.filter("body LIKE '%sound%'"))
    assert (
        not warehouse.payloads.index.exists()
        and not warehouse.payload_rejects.has_inserts()
    )

    ingest.ingest(warehouse, feed_df)
    assert warehouse.payloads.index.read().count() == 2
    assert [row.id for row in warehouse.payload_rejects.read().collect()] == ["broken"]
    assert [row.id for row in warehouse.swaps.read().collect()] == ["sound"]


def test_rerun_recovers_from_partial_failure_and_is_idempotent(
    spark, odd_dir, monkeypatch
):
    warehouse = Warehouse.trial(spark, odd_dir)
    feed_df = Tables(spark, odd_dir).feed
    original_insert = InsertOnlyTable.insert_absent

    def fail_for_syncs(table, *args):
        if table is warehouse.syncs:
            raise ConnectionError("storage went away")
        original_insert(table, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(InsertOnlyTable, "insert_absent", fail_for_syncs)
        marts.ingest_and_refresh(warehouse, feed_df, FEED_BUILD_TIME)
    marts.ingest_and_refresh(warehouse, feed_df, FEED_BUILD_TIME)
    assert_matches_sql(warehouse.value_locked.read(), odd_dir, "feed_to_tvl")

    tables = warehouse.tables.values()
    snapshots = [to_records(table.read()) for table in tables]
    marts.ingest_and_refresh(warehouse, feed_df, FEED_BUILD_TIME)
    for table, rows in zip(tables, snapshots):
        assert_same_rows(table.read(), rows)
