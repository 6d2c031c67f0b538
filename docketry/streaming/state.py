"""State store configuration for streaming jobs. Spark reads it from the session when a query first starts."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from docketry.session import is_local

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SMALL_STATE_PARTITIONS = 4
_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _override_conf(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_small_state_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Use few shuffle partitions for small state. Every state partition commits files in each batch, even if empty."""
    return _override_conf(spark, {_SHUFFLE_PARTITIONS_KEY: _SMALL_STATE_PARTITIONS})


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB when starting a query whose state grows with its input and would exhaust the in-memory store.

    In local mode the state has one partition per core. Settings already in the session take precedence.
    """
    defaults = _ROCKSDB_CONF | (
        {_SHUFFLE_PARTITIONS_KEY: spark.sparkContext.defaultParallelism}
        if is_local(spark)
        else {}
    )
    return _override_conf(
        spark,
        {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        },
    )
