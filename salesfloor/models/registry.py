"""Model registry that tracks numbered versions and their stage assignments in a shared directory."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession
from salesfloor.sources.filesystem import Location

PRODUCTION = "Production"
STAGING = "Staging"
