"""Detect short benchmark items in long documents with MinHash containment search, using only DataFrame functions.

Containment is the fraction of an item's word shingles that appear in a document. Jaccard similarity is unsuitable here
because it decreases with document length. Instead, only the items are sketched, using their smallest shingle hashes,
and each document is scored by how many of those hashes it contains.

Items are partitioned by size in powers of two. A partition's maximum size bounds how many of an item's shingles can be
missing, and its sketches are slightly longer than that bound. An item over the threshold therefore always has enough
sketch hits, so there are no false negatives. A document only probes with hashes up to the maximum hash of the
partitions whose items it is large enough to contain. Candidates are then verified against the actual shingles.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from hearthline.llm.expressions import bound, pack_row_struct, words_of
from hearthline.operators.frames import with_columns_evaluated_once
from hearthline.operators.joins import Lookup, lookup_join
from hearthline.runtime.scratch import materialize


@dataclass(frozen=True)
class ContainmentRule:
    """A document contains an item if it has at least `threshold` of the item's distinct `shingle_words`-word shingles.

    Words are runs of letters and digits, and matching ignores case, punctuation and spacing. `least_hits` is the
    minimum number of sketch hits for a candidate; it trades sketch length against verification cost and never affects
    the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    least_hits: int = 3

    def needed(self, size: Column) -> Column:
        """Return the minimum number of matching shingles for an item with `size` shingles."""
        return F.ceil(size * F.lit(self.threshold).cast("decimal(9, 8)")).cast("long")

    def shingles(self, text: Column) -> Column:
        """Return the text's shingles in order, including duplicates, or an empty array if it has too few words."""

        def build_shingles(words: Column) -> Column:
            def shingle_at(start: Column) -> Column:
                return F.concat_ws(
                    " ",
                    *(words[start + offset] for offset in range(self.shingle_words))
                )

            max_start = F.size(words) - self.shingle_words
            return F.when(
                max_start >= 0, F.transform(F.sequence(F.lit(0), max_start), shingle_at)
            ).otherwise(F.array())

        return bound(words_of(text), build_shingles)


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Add a ``benchmark_items`` array with the ``item_id, containment`` of each item found in a document's ``text``.

    The array is sorted by ``item_id`` and replaces any existing column of that name. All rows are kept. Texts and items
    that are null or shorter than one shingle never match, and benchmark rows are deduplicated.
    """
    distinct_items = benchmark.select(
        "item_id", F.col("text").alias("item_text")
    ).distinct()
    items = materialize(
        distinct_items.withColumn("item", F.monotonically_increasing_id())
    )
    sketches = Lookup(_build_item_sketches(items, rule), ["hash"])
    keyed_docs = documents.select(
        pack_row_struct(documents, "benchmark_items"),
        F.xxhash64("text").alias("text_key"),
    )

    partition_stats = (
        sketches.rows.groupBy("partition").agg(F.min("needed"), F.max("hash")).collect()
    )
    hashes = bound(
        rule.shingles(F.col("row.text")),
        lambda shingles: _probe_hashes(shingles, partition_stats),
    )
    candidates = (
        sketches.join(
            keyed_docs.select("text_key", F.explode(hashes).alias("hash")), "inner"
        )
        .groupBy("text_key", "item", "hits_needed")
        .agg(F.count_distinct("hash").alias("hits"))
        .filter("hits >= hits_needed")
    )
    by_text = (
        lookup_join(candidates, items, ["item"], "inner")
        .groupBy("text_key")
        .agg(
            F.sort_array(F.collect_list(F.struct("item_id", "item_text"))).alias(
                "candidates"
            )
        )
    )
    verified = _verify_candidates(F.col("row.text"), F.col("candidates"), rule)
    matches = F.when(F.col("candidates").isNotNull(), verified).otherwise(F.array())
    result = with_columns_evaluated_once(
        lookup_join(keyed_docs, by_text, ["text_key"]), {"benchmark_items": matches}
    )
    return result.select("row.*", "benchmark_items")


def _build_item_sketches(items: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Build a sketch for each item, returning one row per item and sketch hash."""
    shingled = items.select(
        "item", F.array_distinct(rule.shingles(F.col("item_text"))).alias("shingles")
    )
    hashed = shingled.withColumn("size", F.size("shingles")).select(
        "item",
        "size",
        F.explode(F.transform("shingles", lambda shingle: F.xxhash64(shingle))).alias(
            "hash"
        ),
    )
    # Rank common shingles last: a document containing one would otherwise join to every item that shares it.
    hash_counts = (
        hashed.groupBy("hash").agg(F.count("*").alias("sharing")).filter("sharing > 1")
    )
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.asc_nulls_first("sharing"), "hash")
    )
    partition = F.length(F.bin("size"))
    max_size = F.pow(F.lit(2), partition).cast("long") - 1
    sketch_length = F.least(
        max_size - rule.needed(max_size) + rule.least_hits, F.col("size")
    )
    min_overlap = rule.needed(F.col("size"))
    return (
        lookup_join(hashed, hash_counts, ["hash"])
        .withColumn("place", rank)
        .filter(F.col("place") <= sketch_length)
        .select(
            "hash",
            "item",
            partition.alias("partition"),
            min_overlap.alias("needed"),
            (sketch_length - (F.col("size") - min_overlap)).alias("hits_needed"),
        )
    )


def _probe_hashes(shingles: Column, partition_stats: list[Row]) -> Column:
    """Return a document's distinct hashes that could be in the sketch of an item it is large enough to contain."""
    upper_bounds = [
        F.when(F.size(shingles) >= min_size, max_hash)
        for _, min_size, max_hash in partition_stats
    ]
    hashes = F.transform(shingles, lambda shingle: F.xxhash64(shingle))
    upper_bound = F.array_max(F.array(*upper_bounds).cast("array<long>"))
    return F.array_distinct(
        bound(
            upper_bound,
            lambda max_hash: F.filter(hashes, lambda value: value <= max_hash),
        )
    )


def _verify_candidates(
    text: Column, candidates: Column, rule: ContainmentRule
) -> Column:
    def score_item(shingles: Column, item: Column) -> Column:
        def compute_containment(item_shingles: Column) -> Column:
            return bound(
                F.size(F.array_intersect(shingles, item_shingles)),
                lambda overlap: F.when(
                    overlap >= rule.needed(F.size(item_shingles)),
                    overlap / F.size(item_shingles),
                ),
            )

        containment = bound(
            F.array_distinct(rule.shingles(item["item_text"])), compute_containment
        )
        return F.struct(
            item["item_id"].alias("item_id"), containment.alias("containment")
        )

    scored = bound(
        rule.shingles(text),
        lambda shingles: F.transform(
            candidates, lambda item: score_item(shingles, item)
        ),
    )
    return F.filter(scored, lambda item: item["containment"].isNotNull())
