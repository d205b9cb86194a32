"""A layered PySpark e-commerce warehouse: daily reports and real-time metrics from raw feeds."""

from shopstrata.days import Days
from shopstrata.session import build_session
from shopstrata.sinks.files import Folder
from shopstrata.sources.archive import Archive
from shopstrata.warehouse import Warehouse

__all__ = ["Archive", "Days", "Folder", "Warehouse", "build_session"]
