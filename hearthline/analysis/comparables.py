"""Exact k-nearest-neighbour search for recent sales of similar size to each listing.

Comparing a listing with all sales in its radius is quadratic in dense markets, and infeasible where a geocoder has
assigned many sales the same coordinates. Sales are therefore recursively partitioned into spatial blocks of bounded
size: the denser the market, the smaller the area a block covers. Each listing probes blocks in best-first order, and
each probe returns only its top k sales, so listing-sale pairs are never shuffled or spilled. Every sale is in exactly
one block and a block is pruned only when it cannot improve the result, so the search is exact.

Each probe shuffles the listing once. Blocks are therefore large, so that most listings need a single probe regardless
of market density, and are divided into small cells, so that a probe scans only a small part of its block.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.functions.arithmetic import ratio
from hearthline.functions.dates import elapsed_seconds, start_of_day
from hearthline.functions.geometry import (
    EARTH_RADIUS_M,
    great_circle_metres,
    hilbert_index,
    min_metres_to_box,
    is_valid_point,
)
from hearthline.operators.frames import stack
from hearthline.operators.joins import Lookup
from hearthline.operators.ranking import with_preceding_aggregate
from hearthline.runtime.concurrency import map_concurrently, run_concurrently
from hearthline.runtime.limits import GROUP_ROWS
from hearthline.runtime.scratch import checkpoint, materialize, release, scratch_scope

LISTING_FIELDS = ("ListingContractDate", "LivingArea", "Latitude", "Longitude")
SALE_FIELDS = ("CloseDate", "ClosePrice", "LivingArea", "Latitude", "Longitude")

# Bounding box dimensions. Time is in microseconds.
_AXES = ("Latitude", "Longitude", "time", "area")
_MICROSECONDS_PER_DAY = 86_400_000_000

# Number of sales in the largest blocks. Each block is stored as one row.
_SALES_PER_BLOCK = 16_384
# Approximate number of cells neighbouring a listing.
_NEARBY_CELLS = 4
# Maximum children per node of the block index.
_FAN_OUT = 16
# The number of blocks a listing may probe grows by this factor with each pass.
_WIDTH_GROWTH_FACTOR = 4
# Internal nodes' bounding boxes overlap, so a listing expands this many more nodes than the blocks it may probe.
_SPARE_BOXES = 7
# Maximum (listing, bounding box) pairs ranked per task, about 200 MB.
_RANKED_PER_TASK = 1_000_000
# Number of probes, or of blocks, that makes up an average-sized task.
_VISITS_PER_TASK, _BLOCKS_PER_TASK = 20_000, 16
# A band id increases by 1 per area bucket and by this offset per time bucket.
_LATER_BAND_OFFSET = 2**32
# Rounding tolerance for bounds that are only used for pruning.
_TOLERANCE = 1e-6

_MATCHES_TYPE = "array<struct<distance_m: int, sold_record_id: bigint, close_price_per_sqft: double>>"


@dataclass(frozen=True)
class ComparableSearchConfig:
    """Matching criteria and result limit for the comparable sales search.

    Attributes:
        count: Maximum comparable sales per listing.
        radius_m: Maximum distance, rounded to whole metres.
        lookback_days: How long before the listing date a sale may have closed.
        area_parts: Living areas may differ by at most the listing's area divided by this value.
        shown_per_cell: Maximum sales per cell. Affects performance only, never the result.
    """

    count: int = 5
    radius_m: int = 2000
    lookback_days: int = 365
    area_parts: int = 5
    shown_per_cell: int = 64

    def __post_init__(self) -> None:
        if self.shown_per_cell <= self.count or self.area_parts < 2:
            raise ValueError(
                "shown_per_cell must exceed count, and area_parts must be at least 2"
            )

    @property
    def lookback(self) -> int:
        """`lookback_days` in microseconds."""
        return self.lookback_days * _MICROSECONDS_PER_DAY

    @property
    def block_sales(self) -> int:
        """Maximum sales per block, sized so that selecting cells costs no more than scanning the nearby ones."""
        num_cells = min(
            _NEARBY_CELLS * self.shown_per_cell,
            math.ceil(_SALES_PER_BLOCK / self.shown_per_cell),
        )
        return num_cells * self.shown_per_cell


def find_comparable_sales(
    listings: DataFrame,
    sales: DataFrame,
    config: ComparableSearchConfig = ComparableSearchConfig(),
) -> DataFrame:
    """Return the nearest comparable sales for each listing, breaking ties by lowest ``sold_record_id``.

    Both inputs must be typed and have one row per ``ListingKey``. A listing's own sale is excluded.
    """
    spark = listings.sparkSession
    priced_sales = _select_valid_homes(
        sales.filter(F.col("ClosePrice").isNotNull()), "CloseDate", "ClosePrice"
    )
    blocks, pending = run_concurrently(
        spark,
        lambda: checkpoint(_build_spatial_blocks(priced_sales, config)),
        lambda: materialize(
            _init_search_state(
                _select_valid_homes(listings, "ListingContractDate"), config
            )
        ),
    )
    block_index = _build_block_index(blocks)
    pass_results = []
    max_probes = 1
    num_pending = pending.count()
    while num_pending or not pass_results:
        num_partitions = math.ceil(
            num_pending * (max_probes + _SPARE_BOXES) * _FAN_OUT / _RANKED_PER_TASK
        )
        repartitioned = pending.repartition(
            max(num_partitions, spark.sparkContext.defaultParallelism), "seeker"
        )
        probes = materialize(
            _select_next_blocks(repartitioned, block_index, max_probes, config)
        )
        pass_results.append(materialize(_search_blocks(probes, blocks, config)))
        release(pending, probes)
        pending = materialize(
            _filter_unfinished_listings(pass_results[-1], max_probes, config)
        )
        max_probes = max_probes * _WIDTH_GROWTH_FACTOR
        num_pending = pending.count()
    release(pending)
    return (
        stack(pass_results)
        .filter(F.size("found") > 0)
        .groupBy(F.col("record_id").alias("listing_record_id"))
        .agg(_top_matches(F.flatten(F.collect_list("found")), config).alias("found"))
        .select("listing_record_id", F.posexplode("found").alias("before", "sale"))
        .select("listing_record_id", (F.col("before") + 1).alias("comp_rank"), "sale.*")
        .select(
            "listing_record_id",
            "comp_rank",
            "sold_record_id",
            "distance_m",
            "close_price_per_sqft",
        )
    )


def check_asking_prices(listings: DataFrame, comparables: DataFrame) -> DataFrame:
    """Compare the asking price with the implied price for each listing that has comparable sales.

    The implied price is the listing's living area times the median price per square foot of its comparables.
    """
    # A listing has at most `ComparableSearchConfig.count` comparables, so Spark's built-in median is safe here.
    comp_stats = comparables.groupBy("listing_record_id").agg(
        F.count("*").alias("comp_count"),
        F.max("distance_m").alias("farthest_m"),
        F.median("close_price_per_sqft").alias("comp_price_per_sqft"),
    )
    implied_price = F.col("LivingArea") * F.col("comp_price_per_sqft")
    return comp_stats.join(
        listings.withColumnRenamed("record_id", "listing_record_id"),
        "listing_record_id",
    ).select(
        *comp_stats.columns,
        implied_price.alias("implied_price"),
        ratio(F.col("ListPrice"), implied_price).alias("asking_to_implied_ratio"),
    )


def _select_valid_homes(
    df: DataFrame, timestamp_col: str, *extra_cols: str
) -> DataFrame:
    epoch_seconds = elapsed_seconds(
        start_of_day(date(1970, 1, 1)), F.col(timestamp_col)
    )
    return df.filter(is_valid_point() & (F.col("LivingArea") > 0)).select(
        "record_id",
        "ListingKey",
        "Latitude",
        "Longitude",
        (epoch_seconds * 1_000_000).cast("bigint").alias("time"),
        F.col("LivingArea").alias("area"),
        *extra_cols,
    )


def _comparable_range(
    axis: str, config: ComparableSearchConfig
) -> tuple[Column, Column]:
    """Return the time or area range that a sale must fall within to be comparable to the listing."""
    value = F.col(axis)
    if axis == "time":
        return value - config.lookback, value - 1
    margin = value * (1 / config.area_parts + _TOLERANCE)
    return value - margin, value + margin


def _band(time: Column, area: Column, config: ComparableSearchConfig) -> Column:
    """Return the id of a band, a (time, area) bucket. A listing's ranges span at most two adjacent bands per axis."""
    margin = 1 / config.area_parts + 2 * _TOLERANCE
    return F.floor(time / config.lookback) * _LATER_BAND_OFFSET + F.floor(
        F.log(area) / math.log((1 + margin) / (1 - margin))
    )


def _sort_key(distance: Column, record_id: Column) -> Column:
    """Build the (distance, id) sort key for comparable sales. Null ids sort first."""
    return F.struct(
        distance.cast("int").alias("distance_m"), record_id.alias("sold_record_id")
    )


def _block_sort_key(distance: Column, rank: Column) -> Column:
    """Pack a sale's distance and its id rank within the block into a single bigint sort key."""
    return F.shiftleft(distance.cast("bigint"), 32) + rank


def _bounding_box_aggregates() -> list[Column]:
    """Return aggregates that merge bounding boxes into an enclosing box, a minimum id and a set of bands.

    The bands are those in which a listing's ranges can start and still include a sale. A single mistyped year or area
    can make a bounding box overlap every range, but adds only a few bands.
    """
    return [
        F.struct(*(F.min(f"low.{axis}").alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(f"high.{axis}").alias(axis) for axis in _AXES)).alias("high"),
        F.when(F.every(F.col("first_id").isNotNull()), F.min("first_id")).alias(
            "first_id"
        ),
        F.array_distinct(F.flatten(F.collect_list("bands"))).alias("bands"),
    ]


def _build_spatial_blocks(
    sales: DataFrame, config: ComparableSearchConfig
) -> DataFrame:
    """Partition sales into spatial blocks, returning one row per block with its cells and their sales.

    Each bit of a sale's Hilbert index bisects a map tile. A tile is split if either half fills more than half a block,
    which is detected by comparing sorted rows at that offset. Blocks therefore do not overlap, even with outlier
    geocodes. Sales with identical coordinates are split into blocks by id, matching the tie-break order.

    A cell counts as nearby within ``nearby_m`` of its bounding box. Among cells located at a single point, only those
    with the lowest ids count as nearby.
    """
    block_size = config.block_sales
    position = F.col("position")
    row = F.col("row")
    sort_cols = [position, F.col("record_id")]
    hilbert_window = Window.partitionBy("slice").orderBy(*sort_cols)
    prev_xor = position.bitwiseXOR(F.lag(position).over(hilbert_window))

    def shares_tile(offset: int) -> Column:
        """Check that the Hilbert index `offset` rows away differs in no higher bit than the previous row's does."""
        offset_xor = position.bitwiseXOR(F.lead(position, offset).over(hilbert_window))
        return (offset_xor <= prev_xor) | (offset_xor.bitwiseXOR(prev_xor) < prev_xor)

    starts_tile = prev_xor.isNull() | (
        (prev_xor > 0)
        & (shares_tile(block_size // 2) | shares_tile(-block_size // 2 - 1))
    )
    offset_in_tile = row - F.max(F.when(F.col("starts_tile"), row)).over(
        hilbert_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    band = _band(F.col("time"), F.col("area"), config)
    tiebreak_window = Window.partitionBy("slice", "node").orderBy(
        "record_id", F.col("ClosePrice") / F.col("area")
    )
    diagonal = great_circle_metres(
        *(F.col(corner)[axis] for corner in ("low", "high") for axis in _AXES[:2])
    )
    has_lowest_ids = F.col("first_rank") <= _NEARBY_CELLS * config.shown_per_cell
    return (
        sales.withColumn(
            "position", hilbert_index(F.col("Latitude"), F.col("Longitude"))
        )
        .repartitionByRange(*sort_cols)
        .withColumn("slice", F.shiftleft(F.spark_partition_id().cast("bigint"), 32))
        .withColumns(
            {
                "row": F.col("slice") + F.row_number().over(hilbert_window),
                "starts_tile": starts_tile,
            }
        )
        .withColumns(
            {
                "node": row - offset_in_tile % block_size,
                "cell": row - offset_in_tile % config.shown_per_cell,
            }
        )
        .withColumn("rank", F.row_number().over(tiebreak_window))
        .withColumns(
            {
                "low": F.struct(*_AXES),
                "high": F.struct(*_AXES),
                "first_id": F.col("record_id"),
            }
        )
        .withColumn(
            "bands",
            F.array(
                *(
                    band - band_offset
                    for band_offset in (
                        0,
                        1,
                        _LATER_BAND_OFFSET,
                        _LATER_BAND_OFFSET + 1,
                    )
                )
            ),
        )
        .groupBy("slice", "node", "cell")
        .agg(
            *_bounding_box_aggregates(),
            F.min("rank").alias("first_rank"),
            F.collect_list(F.struct(*sales.columns, "rank")).alias("shown"),
        )
        .withColumn(
            "nearby_m",
            F.when(diagonal > 0, diagonal / 4).when(has_lowest_ids, config.radius_m),
        )
        .groupBy("slice", "node")
        .agg(
            *_bounding_box_aggregates(),
            F.collect_list(
                F.struct("low", "high", "first_rank", "nearby_m", "shown")
            ).alias("cells"),
        )
        .drop("slice")
    )


def _build_block_index(blocks: DataFrame) -> list[Lookup]:
    """Build a bounding box tree with one lookup per level, from the top (``parent`` is 0) down to the blocks."""
    with scratch_scope():
        boxes = materialize(blocks.drop("cells"))
        level = with_preceding_aggregate(
            boxes, [], ["node"], F.sum, F.lit(1), "number"
        ).fillna({"number": 0})
        levels, num_nodes = [], boxes.count()
        while num_nodes > 1 or not levels:
            levels.insert(
                0,
                level.withColumn("parent", F.expr(f"number div {_FAN_OUT}")).drop(
                    "number"
                ),
            )
            level = (
                levels[0]
                .groupBy(F.col("parent").alias("node"))
                .agg(*_bounding_box_aggregates())
            )
            level, num_nodes = level.withColumn("number", F.col("node")), math.ceil(
                num_nodes / _FAN_OUT
            )
        return map_concurrently(
            blocks.sparkSession, lambda df: Lookup(df, ["parent"]), levels
        )


def _init_search_state(
    listings: DataFrame, config: ComparableSearchConfig
) -> DataFrame:
    """Add the initial search state to each listing. The cutoff, ``to_beat``, starts just beyond the radius.

    Blocks are probed in order of their sort key lower bound (``promise``), then block id. ``next_turn`` is the cursor:
    all blocks before it have been processed.
    """
    null_id = F.lit(None).cast("bigint")
    return listings.select(
        F.monotonically_increasing_id().alias("seeker"),
        "*",
        _sort_key(F.lit(config.radius_m + 1), null_id).alias("to_beat"),
        F.struct(
            _sort_key(F.lit(0), null_id).alias("promise"), null_id.alias("block")
        ).alias("next_turn"),
    )


def _overlaps_comparable_ranges(
    low: Column, high: Column, config: ComparableSearchConfig
) -> Column:
    overlaps = F.lit(True)
    for axis in ("time", "area"):
        start, end = _comparable_range(axis, config)
        overlaps &= (high[axis] >= start) & (low[axis] <= end)
    return overlaps


def _min_distance_to_box(low: Column, high: Column) -> Column:
    """Return a lower bound on the distance to any sale in the bounding box, in whole metres."""
    return F.floor(
        min_metres_to_box(F.col("Latitude"), F.col("Longitude"), low, high)
        + (0.5 - _TOLERANCE)
    )


def _sort_key_lower_bound(
    low: Column, high: Column, min_id: Column, config: ComparableSearchConfig
) -> Column:
    """Return the lowest possible sort key in the bounding box, or null if the box is outside the listing's ranges."""
    return F.when(
        _overlaps_comparable_ranges(low, high, config),
        _sort_key(_min_distance_to_box(low, high), min_id),
    )


def _select_next_blocks(
    pending: DataFrame,
    block_index: list[Lookup],
    max_probes: int,
    config: ComparableSearchConfig,
) -> DataFrame:
    """Return one row for each block that a listing probes next, up to `max_probes` per listing.

    The ``next_turn`` cursor advances to the first deferred node, or to null if none was deferred. A listing that
    reaches no block but has a deferred node gets one row with a null ``node``.
    """
    lower_bound = _sort_key_lower_bound(
        F.col("low"), F.col("high"), F.col("first_id"), config
    )
    priority = F.col("turn")
    node = F.col("node")
    cursor = F.col("next_turn")
    is_before_cursor = cursor.isNull() | (priority < cursor)
    priority_window = Window.partitionBy("seeker").orderBy(F.asc_nulls_last("turn"))
    unbounded_window = priority_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Alongside the root row, a placeholder with a null node preserves the listing if all of its branches are pruned.
    frontier = (
        pending.withColumn(
            "band",
            _band(
                _comparable_range("time", config)[0],
                _comparable_range("area", config)[0],
                config,
            ),
        )
        .withColumns({"first_turn": cursor, "next_turn": F.when(F.lit(False), cursor)})
        .withColumn("node", F.explode(F.lit([0, None]).cast("array<bigint>")))
    )
    for level in block_index:
        could_improve = (
            (priority["promise"] < F.col("to_beat"))
            & is_before_cursor
            & F.array_contains("bands", F.col("band"))
        )
        if level is block_index[-1]:
            block = node
            max_nodes = max_probes
            could_improve = could_improve & (priority >= F.col("first_turn"))
        else:
            block = F.lit(None).cast("bigint")
            max_nodes = max_probes + _SPARE_BOXES
        node_priority = F.when(
            node.isNotNull(),
            F.struct(lower_bound.alias("promise"), block.alias("block")),
        )
        frontier = (
            level.join(frontier.withColumnRenamed("node", "parent"))
            # Without explode, the priority expression would be re-evaluated for each reference in the filter.
            .withColumn("turn", F.explode(F.array(node_priority)))
            .filter(node.isNull() | could_improve)
            .withColumn(
                "next_turn",
                F.coalesce(
                    F.nth_value(priority, max_nodes + 1).over(unbounded_window), cursor
                ),
            )
            .withColumn("is_first", F.row_number().over(priority_window) == 1)
            .filter(node.isNull() | is_before_cursor)
            .drop("parent", "low", "high", "first_id", "bands")
        )
    return frontier.filter(
        node.isNotNull() | (F.col("is_first") & cursor.isNotNull())
    ).select(*pending.columns, "node")


def _top_matches(matches: Column, config: ComparableSearchConfig) -> Column:
    return F.slice(F.sort_array(matches), 1, config.count)


def _sort_key_cutoff(matches: Column, config: ComparableSearchConfig) -> Column:
    """Return the listing's cutoff, tightened to the sort key of the k-th match if there is one."""
    kth_match = F.get(matches, config.count - 1)
    return F.least(
        "to_beat",
        F.when(
            kth_match.isNotNull(),
            _sort_key(kth_match["distance_m"], kth_match["sold_record_id"]),
        ),
    )


def _search_blocks(
    probes: DataFrame, blocks: DataFrame, config: ComparableSearchConfig
) -> DataFrame:
    """Add a ``found`` column with the top comparable sales in each probed block.

    Sorting all candidates would spill, so an upper ``bound`` on their sort keys (``grade``) is computed first.
    Candidates are hashed into buckets (``lane``), each keeping only its minimum key. The best `count` buckets hold that
    many distinct sales, so any sale with a higher key can be pruned. The nearby cells give a loose bound, and the cells
    within that bound give a tight one.
    """
    partitioned_probes, block_replicas = _copartition_visits_and_blocks(probes, blocks)
    probe_cols = [*probes.columns, "share"]
    sale = F.col("sale")
    packed_key = F.col("grade")
    bound = F.col("bound")
    bound_m = F.shiftright(bound, 32)
    num_buckets = 2 * config.count + 1
    bucket_minimums = F.array(
        *(
            F.least(F.min(F.when(F.col("lane") == bucket, packed_key)), bound)
            for bucket in range(num_buckets)
        )
    )

    partitioned_probes = partitioned_probes.withColumn(
        "bound", _block_sort_key(F.col("to_beat.distance_m"), F.lit(config.block_sales))
    )
    for max_distance_m in (F.col("cell.nearby_m"), bound_m):
        partitioned_probes = (
            _find_candidate_sales(
                partitioned_probes, block_replicas, max_distance_m, config
            )
            .withColumn("lane", F.pmod(F.hash(sale["rank"]), num_buckets))
            .groupBy(*probe_cols, "bound")
            .agg(
                F.get(F.sort_array(bucket_minimums), config.count - 1).alias("tighter")
            )
            .select(*probe_cols, F.col("tighter").alias("bound"))
        )

    sort_key = _sort_key(F.shiftright(packed_key, 32), sale["record_id"])
    match_struct = sort_key.withField(
        "close_price_per_sqft", sale["ClosePrice"] / sale["area"]
    )
    matches = F.collect_list(
        F.when((packed_key <= bound) & (sort_key < F.col("to_beat")), match_struct)
    )
    return (
        _find_candidate_sales(partitioned_probes, block_replicas, bound_m, config)
        .filter(F.col("keeps_visit") | (packed_key <= bound))
        .groupBy(*probe_cols)
        .agg(_top_matches(matches.cast(_MATCHES_TYPE), config).alias("found"))
        .drop("node", "share")
    )


def _copartition_visits_and_blocks(
    probes: DataFrame, blocks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Co-partition the probes and their blocks, so that joining and grouping them needs no further shuffle.

    To handle skew, a block with more than `GROUP_ROWS` probes is replicated and its probes are salted by ``share``.
    """
    spark = probes.sparkSession
    probe_count = F.col("count")
    num_salts = F.col("shares")
    block_load = Lookup(
        probes.groupBy("node")
        .count()
        .withColumn("shares", F.ceil(probe_count / GROUP_ROWS.of(spark))),
        ["node"],
    )
    estimated_tasks = block_load.rows.agg(
        F.ceil(F.sum(probe_count / _VISITS_PER_TASK + num_salts / _BLOCKS_PER_TASK))
    ).first()[0]
    num_partitions = max(estimated_tasks or 0, spark.sparkContext.defaultParallelism)
    salt = F.coalesce(F.pmod(F.xxhash64("seeker"), num_salts), "seeker")
    salted_probes = block_load.join(probes).select(*probes.columns, salt.alias("share"))
    probed_blocks = block_load.join(blocks.select("node", "cells"), "inner")
    block_replicas = probed_blocks.select(
        "node", "cells", F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("share")
    )
    return salted_probes.repartition(
        num_partitions, "node", "share"
    ), block_replicas.repartition(num_partitions, "node", "share")


def _find_candidate_sales(
    probes: DataFrame,
    block_replicas: DataFrame,
    max_distance_m: Column,
    config: ComparableSearchConfig,
) -> DataFrame:
    """Return a row for each similar ``sale`` that could satisfy the bound, from the cells within `max_distance_m`.

    ``grade`` holds the sale's packed sort key. One row per probe is flagged ``keeps_visit`` and always retained, even
    if its ``grade`` is null.
    """
    cell = F.col("cell")
    sale = F.col("sale")
    bound = F.col("bound")
    latitude = F.col("Latitude")
    low = cell["low"]
    high = cell["high"]
    is_sentinel = F.col("keeps_visit")

    def in_latitude_range(south: Column, north: Column, margin_m: Column) -> Column:
        """Prefilter on latitude, which rules out most cells and sales without any trigonometry."""
        margin_degrees = (margin_m + 1) * math.degrees(1 / EARTH_RADIUS_M)
        return latitude.between(
            south["Latitude"] - margin_degrees, north["Latitude"] + margin_degrees
        )

    is_candidate_cell = (
        in_latitude_range(low, high, max_distance_m)
        & (
            _block_sort_key(_min_distance_to_box(low, high), cell["first_rank"])
            <= F.least(bound, _block_sort_key(max_distance_m + 1, F.lit(0)))
        )
        & _overlaps_comparable_ranges(low, high, config)
    )
    is_similar = (
        (config.area_parts * F.abs(sale["area"] - F.col("area")) <= F.col("area"))
        & sale["time"].between(*_comparable_range("time", config))
        & in_latitude_range(sale, sale, F.shiftright(bound, 32))
        & (sale["ListingKey"] != F.col("ListingKey"))
    )
    distance_m = great_circle_metres(
        latitude, F.col("Longitude"), sale["Latitude"], sale["Longitude"]
    )
    is_first = F.coalesce("index", F.lit(0)) == 0
    return (
        probes.join(block_replicas.hint("shuffle_hash"), ["node", "share"], "left")
        .select(*probes.columns, F.posexplode_outer("cells").alias("index", "cell"))
        .withColumn("keeps_visit", is_first)
        .filter(is_sentinel | is_candidate_cell)
        .select(
            *probes.columns,
            is_sentinel,
            F.posexplode_outer(cell["shown"]).alias("index", "sale"),
        )
        .withColumn("keeps_visit", is_sentinel & is_first)
        .filter(is_sentinel | is_similar)
        .withColumn(
            "grade",
            F.when(
                is_similar, _block_sort_key(F.floor(distance_m + 0.5), sale["rank"])
            ),
        )
    )


def _filter_unfinished_listings(
    probe_results: DataFrame, max_probes: int, config: ComparableSearchConfig
) -> DataFrame:
    """Keep the listings for which a deferred node could still contain a better match."""
    pending = probe_results.filter(F.col("next_turn").isNotNull())
    if max_probes > 1:
        pending = pending.groupBy("seeker").agg(
            *(
                F.first(name).alias(name)
                for name in pending.columns
                if name not in ("seeker", "found")
            ),
            _top_matches(F.flatten(F.collect_list("found")), config).alias("found"),
        )
    with_cutoff = pending.withColumn(
        "to_beat", _sort_key_cutoff(F.col("found"), config)
    ).drop("found")
    return with_cutoff.filter(F.col("next_turn.promise") < F.col("to_beat"))
