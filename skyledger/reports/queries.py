"""Network-wide report tables, computed directly from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from skyledger.sources.tables import read_network
