"""Data sources and storage: extracts, the ERP database, plan files and the warehouse."""

from typing import Protocol

from pyspark.sql import DataFrame


class Tables(Protocol):
    """Protocol for looking up tables by name, e.g. in an extract directory, a warehouse layer or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...
