"""Load, merge, validate and query SCD Type 2 history tables on a data lake with Spark."""

from varve.dataset import DataSet
from varve.replica import Replica
from varve.session import build_session
from varve.sources.layout import ORC, PARQUET, Storage
from varve.spec import STANDARD, HistorySpec

__all__ = [
    "ORC",
    "PARQUET",
    "STANDARD",
    "DataSet",
    "HistorySpec",
    "Replica",
    "Storage",
    "build_session",
]
