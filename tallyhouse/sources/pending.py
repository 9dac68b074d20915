"""Lazily built tables, so that jobs that don't depend on them can run without waiting."""

import threading
from collections.abc import Callable, Mapping
from concurrent.futures import Future

from pyspark.sql import DataFrame

from tallyhouse.sources import Tables


class LazyTables:
    """Builds tables on first access and caches the result or exception. Other names resolve from ``fallback``."""

    def __init__(
        self, builders: Mapping[str, Callable[[], DataFrame]], fallback: Tables
    ) -> None:
        self._unclaimed = dict(builders)
        self._outcomes: dict[str, Future[DataFrame]] = {
            name: Future() for name in builders
        }
        self._others = fallback
        self._lock = threading.Lock()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._outcomes:
            return self._others[name]
        with self._lock:
            builder = self._unclaimed.pop(name, None)
        if builder:
            try:
                self._outcomes[name].set_result(builder())
            except BaseException as error:
                self._outcomes[name].set_exception(error)
        return self._outcomes[name].result()
