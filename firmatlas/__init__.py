"""Market analytics on a national company registry, for Apache Spark."""

from firmatlas.case import Case
from firmatlas.registry import Registry
from firmatlas.session import start_session
from firmatlas.sources.tables import SourceTables
from firmatlas.sources.warehouse import Warehouse

__all__ = ["Case", "Registry", "SourceTables", "Warehouse", "start_session"]
