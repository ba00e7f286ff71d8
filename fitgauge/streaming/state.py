"""State store settings, which are fixed when a streaming query first starts."""

from collections.abc import Mapping

STATELESS_SETTINGS: Mapping[str, str] = {}

# One state row per model and confusion cell or day. Each state partition writes a file per batch,
# and rows are pre-aggregated before the shuffle, so a few partitions suffice for any cluster size.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "8"}

# One state row per distinct key. RocksDB keeps state on disk, and each batch uploads only a changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
