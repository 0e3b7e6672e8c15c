"""The Parquet tables that jobs write to."""

from sensorlake.store.store import Store
from sensorlake.store.table import Batch, Table, commit

__all__ = ["Batch", "Store", "Table", "commit"]
