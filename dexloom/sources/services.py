"""Calls to the three remote services, made from the executors.

A *client* is any picklable function from (service, key) to (HTTP status, body) that raises
`OSError` when it gets no answer.
"""

import json
import random
import sys
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    row_number,
    sort_array,
    struct,
    to_json,
)

# Shipping this code with the task spares executors from having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAYLOAD, TOKEN, POOL = "payload", "token", "pool"

Client = Callable[[str, str], tuple[int, str | None]]

_RETRYABLE_STATUSES = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)
_RESPONSE_COLUMNS = {
    "service": "string",
    "key": "string",
    "attempts": "int",
    "status": "int",
    "body": "string",
    "error": "string",
    "fetched_at": "timestamp",
}
_TOKEN_QUERY = (
    "query($address: String!) { ft { token(address: $address) "
    "{ address standard symbol name decimals createdAt rootOwner totalSupply } } }"
)


@dataclass(frozen=True)
class HttpClient:
    """The services over HTTP.

    Attributes:
        payload_url: Gives a decoded message; `{key}` stands for the message id.
        token_url: The GraphQL endpoint that knows token metadata.
        pool_url: Gives a pool contract's answer about its tokens; `{key}` stands for its address.
    """

    payload_url: str
    token_url: str
    pool_url: str
    timeout_seconds: float = 30.0

    def request(self, service: str, key: str) -> Request:
        """The HTTP request for one lookup."""
        if service == TOKEN:
            body = json.dumps({"query": _TOKEN_QUERY, "variables": {"address": key}})
            return Request(
                self.token_url, body.encode(), {"Content-Type": "application/json"}
            )
        url = self.payload_url if service == PAYLOAD else self.pool_url
        return Request(url.format(key=quote(key, safe=":")))

    def __call__(self, service: str, key: str) -> tuple[int, str | None]:
        try:
            response = urlopen(self.request(service, key), timeout=self.timeout_seconds)
        except HTTPError as refusal:
            response = refusal
        with response:
            return response.status, response.read().decode(errors="replace") or None


@dataclass(frozen=True)
class RecordedResponses:
    """The services played back from a table, for runs without a network.

    In each run, the nth call for a `service` and `lookup_key` gets their nth row by `reply_id`. A
    call whose row is missing or has no `status` times out.
    """

    replies: DataFrame


@dataclass(frozen=True)
class CallPolicy:
    """How hard the services are pressed: at most `tasks * threads` calls are open at a time."""

    tasks: int = 8
    threads: int = 4
    attempts: int = 4
    backoff_seconds: float = 0.5


def call_with_retries(
    client: Client, policy: CallPolicy, service: str, key: str
) -> tuple:
    """Ask until there is an answer, waiting about twice as long after each failure.

    Lost connections, server errors and requests to slow down are tried again; a refusal is not.
    Only a success is an answer. Any other row has an `error` and no status.
    """
    error = None
    for attempt in range(1, policy.attempts + 1):
        if error:
            time.sleep(
                policy.backoff_seconds * 2 ** (attempt - 2) * random.uniform(0.5, 1.5)
            )
        try:
            status, body = client(service, key)
        except (OSError, HTTPException) as failure:
            error = repr(failure)
            continue
        if 200 <= status < 300:
            return service, key, attempt, status, body, None, datetime.now(UTC)
        error = f"HTTP {status}"
        if status < 500 and status not in _RETRYABLE_STATUSES:
            break
    return service, key, attempt, None, None, error, datetime.now(UTC)


def _with_recorded_responses(
    wanted: DataFrame, replies: DataFrame, calls: int
) -> DataFrame:
    """Add the `recorded` replies to each key's first calls, as JSON."""
    turn = row_number().over(
        Window.partitionBy("service", "lookup_key").orderBy("reply_id")
    )
    listed = sort_array(collect_list(struct("reply_id", "status", "body")))
    first = replies.withColumn("turn", turn).where(col("turn") <= calls)
    per_key = first.groupBy("service", col("lookup_key").alias("key"))
    return wanted.join(
        per_key.agg(to_json(listed).alias("recorded")), ["service", "key"], "left"
    )


def _make_replay_client(recorded: str | None) -> Client:
    replies = iter(json.loads(recorded) if isinstance(recorded, str) else ())

    def client(_service: str, _key: str) -> tuple[int, str | None]:
        reply = next(replies, {})
        if "status" not in reply:
            raise TimeoutError
        return reply["status"], reply.get("body")

    return client


def fetch(
    wanted: DataFrame, services: Client | RecordedResponses, policy: CallPolicy
) -> DataFrame:
    """One answer or error per row of `wanted` (service, key). Every action calls anew."""
    live = None if isinstance(services, RecordedResponses) else services
    if live is None:
        wanted = _with_recorded_responses(wanted, services.replies, policy.attempts)

    def call(row: tuple) -> tuple:
        return call_with_retries(
            live or _make_replay_client(row.recorded), policy, row.service, row.key
        )

    def call_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(policy.threads) as pool:
            for batch in batches:
                answers = pool.map(call, batch.itertuples())
                yield pd.DataFrame(answers, columns=list(_RESPONSE_COLUMNS))

    schema = ", ".join(f"{name} {kind}" for name, kind in _RESPONSE_COLUMNS.items())
    return wanted.repartition(policy.tasks, "key").mapInPandas(call_all, schema)
