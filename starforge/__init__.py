"""Starforge builds, maintains and queries a dimensional sales warehouse on Spark."""

from starforge.session import start_session
from starforge.sources.shop import Source
from starforge.sources.table import Table
from starforge.sources.warehouse import Warehouse

__all__ = ["Source", "Table", "Warehouse", "start_session"]
