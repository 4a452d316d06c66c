"""Skew-aware joins between a fact table and a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from hearthline.functions.text import quoted
from hearthline.runtime.limits import BROADCAST_BYTES, GROUP_ROWS
from hearthline.runtime.scratch import checkpoint

# Salt only the most frequent keys, which caps the hot-key broadcast at about 2 MB. Any other key accounts for
# less than 1/100,000 of the fact rows and is joined unsalted.
MAX_SALTED_KEYS = 100_000


class Lookup:
    """A checkpointed lookup table that chooses a join strategy based on its measured size.

    A table of at most `BROADCAST_BYTES` is broadcast to avoid shuffling the fact table. Otherwise both sides are
    shuffled, and keys with more than `GROUP_ROWS` fact rows are salted to distribute them across tasks.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self.rows = checkpoint(rows)
        self.keys = list(keys)
        size_bytes = measure_bytes(self.rows)
        self.is_empty = size_bytes == 0
        self.is_small = size_bytes <= BROADCAST_BYTES.of(rows.sparkSession)

    def join(self, fact_df: DataFrame, how: str = "left") -> DataFrame:
        """Join on the key columns. `how` is ``left``, ``inner``, ``left_semi`` or ``left_anti``."""
        if self.is_small:
            return fact_df.join(F.broadcast(self.rows), self.keys, how)
        if fact_df.isStreaming:
            raise ValueError(
                "a stream's hot keys cannot be counted; join a large lookup to each micro-batch instead"
            )
        return _salted_join(fact_df, self.rows, self.keys, how)


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a fact table to a lookup table through a single-use `Lookup`."""
    return Lookup(lookup_df, keys).join(fact_df, how)


def measure_bytes(rows: DataFrame) -> int:
    """Compute the in-memory size in bytes by scanning the rows instead of relying on plan statistics."""
    row_size_sql = " + ".join(
        _size_sql(quoted(field.name), field.dataType) for field in rows.schema
    )
    return rows.selectExpr(f"coalesce(sum(16L + {row_size_sql}), 0)").collect()[0][0]


def _fixed_size(data_type: DataType) -> int | None:
    if isinstance(data_type, StructType):
        field_sizes = [_fixed_size(field.dataType) for field in data_type]
        return None if None in field_sizes else 16 + sum(field_sizes)
    return None if isinstance(data_type, ArrayType | StringType | BinaryType) else 8


def _size_sql(expr: str, data_type: DataType, depth: int = 0) -> str:
    if size := _fixed_size(data_type):
        return str(size)
    if isinstance(data_type, StructType):
        field_sizes = (
            _size_sql(f"{expr}.{quoted(field.name)}", field.dataType, depth)
            for field in data_type
        )
        return " + ".join(["16", *field_sizes])
    if not isinstance(data_type, ArrayType):
        return f"16 + coalesce(octet_length({expr}), 0)"
    if size := _fixed_size(data_type.elementType):
        return f"24 + {size}L * coalesce(array_size({expr}), 0)"
    item, total = f"_item{depth}", f"_total{depth}"
    item_size = _size_sql(item, data_type.elementType, depth + 1)
    return f"24 + coalesce(aggregate({expr}, 0L, ({total}, {item}) -> {total} + {item_size}), 0)"


def _salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    spark = fact_df.sparkSession
    key_hash = F.xxhash64(*keys)
    # A few salts per shuffle partition are enough to distribute a key evenly; more would only replicate lookup rows.
    max_salts = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot_keys_df = checkpoint(
        fact_df.groupBy(key_hash.alias("_key_hash"))
        .agg(F.ceil(F.count("*") / GROUP_ROWS.of(spark)).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )
    if hot_keys_df.isEmpty():
        return fact_df.join(lookup_df.hint("merge"), keys, how)

    def with_salt_counts(df: DataFrame) -> DataFrame:
        return df.withColumn("_key_hash", key_hash).join(
            F.broadcast(hot_keys_df), "_key_hash", "left"
        )

    # Hashing the partition ID distributes even identical rows, while a retried task still computes the same salts.
    num_salts = F.least(F.coalesce("_salts", F.lit(1)), F.lit(max_salts))
    row_hash = F.xxhash64(F.spark_partition_id(), *map(quoted, fact_df.columns))
    salted_df = (
        with_salt_counts(fact_df)
        .withColumn("_salt", F.pmod(row_hash, num_salts))
        .drop("_key_hash", "_salts")
    )
    replicated_df = with_salt_counts(lookup_df).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(
        replicated_df.drop("_key_hash", "_salts").hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")
