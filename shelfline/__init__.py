"""Sales, stock and procurement jobs for a chain of convenience stores, on Apache Spark."""

from shelfline.session import build_session
from shelfline.sources.dataset import Dataset, open_dataset
from shelfline.sources.warehouse import Warehouse

__all__ = ["Dataset", "Warehouse", "build_session", "open_dataset"]
