import pytest

from tallyhouse.session import PARTITIONS_SETTING
from tests.support import settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with settings(spark, {PARTITIONS_SETTING: 3}):
        yield
