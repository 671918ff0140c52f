"""Query registry: public functions that take `(spark, data_dir)` and return a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dexloom.analytics import (
    audits,
    estimates,
    liquidity,
    markets,
    network,
    overview,
    patterns,
    routing,
    traders,
)
from dexloom.models import anomalies, next_day, recommendations, segments
from dexloom.plans import (
    catalog_views,
    ingest,
    ingest_steps,
    lookups,
    maintenance,
    mart_steps,
    marts,
    views,
)
from dexloom.streaming import feed_health, indexing, reserves, trading

_MODULES = (
    *(
        ingest,
        marts,
        views,
        catalog_views,
        maintenance,
        lookups,
        ingest_steps,
        mart_steps,
    ),
    *(indexing, feed_health, reserves, trading),
    *(
        audits,
        markets,
        liquidity,
        traders,
        network,
        overview,
        patterns,
        routing,
        estimates,
    ),
    *(segments, next_day, recommendations, anomalies),
)


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation is DataFrame


QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and _is_query(function)
}
