"""Bronze load jobs for a directory of extracts. They write to a temporary warehouse unless ``warehouse`` is given."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.warehouse import Warehouse

# Tables that only some ERP exports contain. They are worth keeping, but no silver model reads them.
OPTIONAL_TABLES = ("stock_scrap",)
