"""Index a blockchain's message feed and analyse the token exchange that runs on it, with Spark."""

from dexloom.config import Market
from dexloom.session import build_session
from dexloom.sources.tables import Tables
from dexloom.sources.warehouse import Warehouse

__all__ = ["Market", "Tables", "Warehouse", "build_session"]
