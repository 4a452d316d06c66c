"""Size thresholds at which operators switch from a direct to a distributed strategy. They never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A size limit that can be overridden in the Spark configuration."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for this session, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum measured size, in bytes, of a lookup table to broadcast.
BROADCAST_BYTES = Limit("spark.hearthline.broadcastBytes", 32 * 1024 * 1024)

# Maximum number of rows per key that a single task processes.
GROUP_ROWS = Limit("spark.hearthline.groupRows", 200_000)

# Maximum number of input files per streaming micro-batch.
FILES_PER_BATCH = Limit("spark.hearthline.filesPerBatch", 10_000)

# Number of key buckets in a new store. A load reads only the buckets that its keys map to.
KEY_BUCKETS = Limit("spark.hearthline.keyBuckets", 16)

# Number of loads between a store's checks for partitions to compact.
LOADS_PER_COMPACTION = Limit("spark.hearthline.loadsPerCompaction", 32)
