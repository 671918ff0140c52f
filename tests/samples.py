"""Builders for small test tables. All addresses, messages and corrupted documents are synthetic."""

import json
import os
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dexloom.config import BUILD_TIME, DAY, FEED_BUILD_TIME, MARKET, PERIOD_START
from dexloom.sources.schemas import INPUT_TABLES

NATIVE = MARKET.native_token
G = 10**9


def utc_timestamp(seconds: int, micros: int = 0) -> datetime:
    return datetime.fromtimestamp(seconds, UTC) + timedelta(microseconds=micros)


def _to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[dict] | list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from the rows, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(_to_arrow_table(records, schema), schema)


def append_table_file(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Append a Parquet part file to a table in the data directory."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        _to_arrow_table(rows, INPUT_TABLES[name]),
        table_dir / f"part-{part_number}.parquet",
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables, leaving unspecified ones empty, and return the data directory."""
    for name in INPUT_TABLES:
        append_table_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def corrupt_files(data_dir: Path, pattern: str) -> None:
    """Corrupt matching files so reads fail, preserving size and mtime so listings are unchanged."""
    paths = list(Path(data_dir).rglob(pattern))
    assert paths
    for path in paths:
        original_stat = path.stat()
        path.write_bytes(b"?" * original_stat.st_size)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def make_swap(
    id, created_at, sender, src_token, src_amount, dst_token, dst_amount, **fields
) -> dict:
    legs = {"src_token": src_token, "src_amount": src_amount}
    legs |= {"dst_token": dst_token, "dst_amount": dst_amount}
    return {"id": id, "created_at": created_at, "sender": sender, **legs, **fields}


def make_pool_tables(*pools: tuple) -> dict[str, list[dict]]:
    """Build pair and sync rows from (id, token0, reserve0, token1, reserve1) pool tuples."""
    return {
        "dex_pair": [
            {"id": p, "token0": a, "token1": b, "sync_id": p} for p, a, _, b, _ in pools
        ],
        "sync_event": [
            {"id": p, "reserve0": x, "reserve1": y} for p, _, x, _, y in pools
        ],
    }


def make_message(id: str | None, **fields) -> dict:
    """Build a valid queue document for an emitted message."""
    null_fields = dict.fromkeys(
        ["value", "fwd_fee", "ihr_fee", "import_fee", "bounce", "bounced"]
    )
    defaults = {
        "src": "pool",
        "dst": "",
        "msg_type_name": "ExtOut",
        "created_lt": "0x1",
    }
    return {
        "messages": {
            "id": id,
            "created_at": BUILD_TIME + 1,
            **defaults,
            **null_fields,
            **fields,
        }
    }


def make_event(name: str | None, tokens: object, **fields) -> dict:
    metadata = {"parsed_type": "Event", "name": name, "function_id": 7, "headers": {}}
    return {**metadata, "tokens": tokens, **fields}


def make_swap_event(**fields) -> dict:
    tokens = {
        "sender": "u1",
        "recipient": "u2",
        "spentTokenRoot": NATIVE,
        "spentAmount": str(20 * G),
        "receiveTokenRoot": "A",
        "receiveAmount": str(10 * G),
        "fees": [{"pool_fee": "60", "beneficiary_fee": "0", "beneficiary": "b1"}],
    }
    return make_event("Exchange", tokens | fields)


def sync_event(**fields) -> dict:
    return make_event("Sync", {"reserves": ["25", "10"], "lp_supply": "1000"} | fields)


def make_token_response(address: object, **fields) -> dict:
    token = {
        "address": address,
        "standard": "fungible",
        "symbol": "SYM",
        "name": "Token",
    }
    token |= {
        "decimals": 9,
        "createdAt": 1,
        "rootOwner": "owner",
        "totalSupply": "1000",
    }
    return {"ft": {"token": token | fields}}


def make_pool_response(token0: str, token1: str) -> dict:
    return {
        "left": {"_address": token0},
        "right": {"_address": token1},
        "lp": {"_address": "lp"},
    }


def text(document: object) -> str | None:
    return (
        document
        if document is None or isinstance(document, str)
        else json.dumps(document)
    )


def make_feed_rows(*documents: object, first_seq: int = 1) -> list[dict]:
    return [
        {
            "seq": seq,
            "received_at": utc_timestamp(BUILD_TIME + seq),
            "body": text(document),
        }
        for seq, document in enumerate(documents, first_seq)
    ]


def make_payload_rows(**documents: object) -> list[dict]:
    return [
        {"id": id, "status": 200, "body": text(body)} for id, body in documents.items()
    ]


def make_response_rows(*responses: tuple[str, object]) -> list[dict]:
    return [
        {
            "call_id": n,
            "address": address,
            "fetched_at": utc_timestamp(BUILD_TIME + n),
            "body": text(body),
        }
        for n, (address, body) in enumerate(responses, 1)
    ]


class EdgeCaseMarket:
    """Generator for a small market dataset with a high density of edge cases.

    Traders, tokens and pools have low cardinality, and timestamps fall on or near every window
    boundary. Amounts may repeat, be zero or exceed 64 bits. Nulls are injected across columns, and
    JSON documents are randomly corrupted.
    """

    UNITS = {
        NATIVE: G,
        "A": G,
        "a": G,
        "B": 10**6,
        "C": G,
        "W": 10**31,
        "X": G,
        "new": G,
    }
    POOLS = {
        "p1": (NATIVE, "A"),
        "p2": ("A", NATIVE),
        "p3": ("B", NATIVE),
        "p4": ("A", "B"),
        "p5": (NATIVE, "W"),
        "p6": ("W", "A"),
        "p7": ("B", "C"),
        "p8": (NATIVE, NATIVE),
        "p9": ("B", "B"),
        "p10": ("C", "X"),
        "p11": ("X", "a"),
    }
    BORDERS = (
        PERIOD_START,
        BUILD_TIME - 2 * DAY,
        BUILD_TIME - DAY,
        BUILD_TIME - 3_600,
        BUILD_TIME,
    )
    OFFSETS = (-3_600, -1_800, -1_200, -601, -60, -11, -10, -1, 0, 0, 1, 10, 59, 600)
    JUNK = (
        None,
        1,
        1.5,
        True,
        "",
        "x",
        "1.5",
        "-1",
        "0x1g",
        "1\n",
        "9" * 39,
        2**63,
        [],
        {},
        [1],
    )

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.messages: list[dict] = []

    def tables(self) -> dict[str, list[dict]]:
        swaps = [row for _ in range(150) for row in self._swaps()]
        syncs = [self._sync() for _ in range(200)]
        self.messages += [self._transfer() for _ in range(80)]
        base_tables = {
            "exchange_event": swaps,
            "sync_event": syncs,
            "chain_messages": self.messages,
            "tokens_info": [
                self._token(token)
                for token in (NATIVE, "A", "a", "B", "C", "W", "idle")
            ],
            "dex_pair": [self._pair(pool, syncs) for pool in self.POOLS],
            "price_history": [self._price(price_id) for price_id in range(120)],
        }
        tables_with_nulls = {
            name: list(map(self._with_nulls, rows))
            for name, rows in base_tables.items()
        }
        return tables_with_nulls | self._raw()

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _with_nulls(self, row: dict) -> dict:
        non_nullable = ("id", "build_time")
        return {
            k: v if k in non_nullable or not self._chance(0.03) else None
            for k, v in row.items()
        }

    def _id(self) -> str:
        return f"{self.random.getrandbits(48):012x}"

    def _time(self) -> int:
        return self.pick(self.BORDERS) + self.pick(self.OFFSETS)

    def _amount(self, token: str) -> int:
        quarters = self.pick([0, 2, 10, 42, 396, 400, 400, 400, 404, 1_000])
        return quarters * self.UNITS[token] // 4 + self.pick([0, 0, 0, 1])

    def _emit(self, pool: str, time: int, logical_time: int) -> dict:
        row = {"id": self._id(), "created_at": time}
        if self._chance(0.95):
            self.messages.append(
                row | {"src": pool, "created_lt": logical_time, "msg_type": "ExtOut"}
            )
        delay = self.pick([-2, 0, 0, 1, 1_200, 2_400, 5_000, DAY, 2 * DAY])
        return row | {"inserted_at": utc_timestamp(time + delay, self.pick([0, 1]))}

    def _swaps(self) -> list[dict]:
        """Generate a swap, sometimes followed by a random sender's copy trade and a reversal."""
        pool = self.pick([*self.POOLS, "p1", "p1", "p1", "p3"])
        src, dst = self.random.sample(self.POOLS[pool], 2)
        time = self._time()
        logical_time = self.random.randrange(20)
        senders = [
            "bot",
            "bot",
            "bot",
            "BOT",
            "u1",
            "u2",
            f"u{self.random.randrange(30)}",
        ]
        sender = self.pick(senders)
        trades = [
            (sender, src, dst),
            (self.pick(senders), src, dst),
            (sender, dst, src),
        ]
        return [
            make_swap(
                None,
                None,
                trader,
                sold,
                self._amount(sold),
                bought,
                self._amount(bought),
            )
            | self._emit(pool, time, logical_time + n)
            | {
                "recipient": self.pick(
                    [trader, trader, trader, f"u{self.random.randrange(60)}"]
                )
            }
            | {"pool_fee": self.pick([0, 3, 700]), "beneficiary_fee": self.pick([0, 5])}
            | {"beneficiary": self.pick(["b1", "b2"])}
            for n, (trader, sold, bought) in enumerate(trades[: self.pick([1, 1, 3])])
        ]

    def _sync(self) -> dict:
        pool = self.pick([*self.POOLS, "p1", "p1", "p1", "", "unregistered"])
        token0, token1 = self.POOLS.get(pool, ("A", "B"))
        return self._emit(pool, self._time(), self.random.randrange(20)) | {
            "pool": pool,
            "reserve0": self._amount(token0),
            "reserve1": self._amount(token1),
            "lp_supply": self.pick([0, 1_000, 1_000, 1_000, 10**37]),
        }

    def _transfer(self) -> dict:
        accounts = [
            "",
            "hub",
            "hub",
            *(f"w{self.random.randrange(25)}" for _ in range(9)),
        ]
        return {
            "id": self._id(),
            "src": self.pick(accounts),
            "dst": self.pick(accounts),
            "created_at": self._time(),
            "msg_type": self.pick(["Internal"] * 9 + ["internal"]),
            "msg_value": self.pick([0, 1, 5 * G, 7 * G, 2**63 - 1]),
            "fwd_fee": self.pick([-31, 2**63 - 1]),
            "import_fee": self.pick([None, 2**63 - 1]),
            "bounced": self._chance(0.1),
        }

    def _token(self, token: str) -> dict:
        return {
            "id": token,
            "symbol": self.pick(["ÄB", " äb ", "äb", "äb\t", "", " "]),
            "token_name": 'say "雲"\n',
            "decimals": (
                None if token == "C" else len(str(self.UNITS.get(token, 1))) - 1
            ),
            "created_at": self.pick([None, 1, 1, 2]),
            "total_supply": self.pick([0, 10**38 - 1]),
            "updated_at": utc_timestamp(PERIOD_START, 1),
        }

    def _pair(self, pool: str, syncs: list[dict]) -> dict:
        pool_sync_ids = [row["id"] for row in syncs if row["pool"] == pool]
        token0, token1 = self.POOLS[pool]
        sync_id = self.pick(
            [*pool_sync_ids, *pool_sync_ids, "dangling", syncs[0]["id"]]
        )
        return {
            "id": pool,
            "token0": token0,
            "token1": token1,
            "lp": "lp",
            "sync_id": sync_id,
        }

    def _price(self, price_id: int) -> dict:
        return {
            "id": price_id,
            "build_time": utc_timestamp(self._time(), self.pick([0, 0, 1])),
            "address": self.pick([NATIVE, "A", "A", "B", "C", "W", "X"]),
            "price": Decimal(
                self.pick(["0", "0.25", "1", "1", "3", "0.00000000000000000001"])
            ),
        }

    def _damaged(self, document: dict) -> str | None:
        """Serialize a document, sometimes dropping or replacing a value or corrupting the JSON."""
        if self._chance(0.35):
            locations, nodes = [], [document]
            for node in nodes:
                for key in range(len(node)) if isinstance(node, list) else node:
                    locations.append((node, key))
                    if isinstance(node[key], dict | list):
                        nodes.append(node[key])
            node, key = self.pick(locations)
            if self._chance(0.3):
                del node[key]
            else:
                node[key] = self.pick(self.JUNK)
        body = json.dumps(document, ensure_ascii=self._chance(0.5))
        malformed = [
            None,
            "",
            body[:-1],
            body + "}",
            body + " x",
            f"[{body}]",
            json.dumps(body),
        ]
        return self.pick(malformed) if self._chance(0.08) else body

    def _payload(self) -> dict:
        sold = self.pick(list(self.UNITS))
        bought = self.pick([NATIVE, *self.UNITS])
        amounts = {
            "spentAmount": str(self._amount(sold)),
            "receiveAmount": str(self._amount(bought)),
        }
        swap = make_swap_event(spentTokenRoot=sold, receiveTokenRoot=bought, **amounts)
        sync = sync_event(
            reserves=[str(self._amount("A")) for _ in range(self.pick([2, 2, 3]))]
        )
        other = make_event(
            self.pick(["Note", "sync", None]),
            {"雲": [1.5, None], "a.b": {}},
            extra=None,
        )
        return self.pick([swap, swap, sync, sync, other])

    def _raw(self) -> dict[str, list[dict]]:
        ids = [self._id() for _ in range(220)] + [
            row["id"] for row in self.messages[::20]
        ]
        new_pools = ["new1", "new2", "new3", "unanswered"]
        feed = []
        for seq in range(0, 900, 2):
            time = self.pick([BUILD_TIME, FEED_BUILD_TIME]) + self.pick(self.OFFSETS)
            document = make_message(
                self.pick(ids),
                created_at=time,
                src=self.pick([*self.POOLS, *new_pools, None]),
                msg_type_name=self.pick(["ExtOut"] * 8 + ["extout", "Internal"]),
                value=self.pick(
                    [None, "0X00000000000000001F", "-0x8000000000000000", "ff"]
                ),
                bounce=self.pick([None, True]),
                memo="雲",
            )
            received_at = utc_timestamp(
                time + self.pick([-2, 0, 1_200, 1_201]), self.pick([0, 999_999])
            )
            feed.append(
                {
                    "seq": seq,
                    "received_at": received_at,
                    "body": self._damaged(document),
                }
            )
        payloads = [
            {
                "id": id,
                "status": self.pick([200] * 9 + [204, 502]),
                "body": self._damaged(body),
            }
            for id, body in ((id, self._payload()) for id in ids[15:])
        ]
        token_responses = [
            (
                token,
                make_token_response({"X": "x"}.get(token, token), totalSupply=supply),
            )
            for token in self.random.choices(["A", "X", "new"], k=40)
            for supply in [self.pick(["7", "007", "8", None])]
        ]
        pool_responses = [
            (
                pool,
                self.pick(
                    [make_pool_response(NATIVE, "new"), {"lp": {"_address": "lp2"}}]
                )
                | roots,
            )
            for pool in self.random.choices(["p1", *new_pools[:3], *"qrstuvw"], k=30)
            for roots in [{"roots": ["A", {"_address": "B"}, "C"]}]
        ]
        return {
            "message_feed": feed,
            "decoded_payloads": payloads + payloads[::7],
            "token_lookup": make_response_rows(
                *((key, self._damaged(doc)) for key, doc in token_responses)
            ),
            "pool_lookup": make_response_rows(
                *((key, self._damaged(doc)) for key, doc in pool_responses)
            ),
        }
