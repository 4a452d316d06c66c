"""Split CSV files of any size into records, allowing line breaks inside quoted fields.

Spark's ``multiLine`` reader processes each file in a single task. This module reads the files as plain text in normal
input splits (blocks) and reassembles multiline records afterwards. Whether a block starts inside a quoted field is
derived from a one-row summary of each preceding block. That step uses line numbers rather than the text, and only the
lines of multiline records are grouped.

A quote that is never properly closed corrupts only its own line: subsequent lines remain separate records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from hearthline.functions.arithmetic import null_as_false
from hearthline.operators.frames import with_columns_evaluated_once
from hearthline.operators.joins import Lookup, lookup_join
from hearthline.runtime.scratch import materialize

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"|(?!")[^,]*+)'
_UNCLOSED_RECORD = rf'(?:{_CELL},)*+"{_QUOTED_TEXT}'

# Matches a line that ends inside a quoted field when parsed as the start of a record.
_OPENS_QUOTE = rf"\A{_UNCLOSED_RECORD}\z"
# Match lines that start inside a quoted field and, respectively, end inside one or terminate the record.
_STAYS_IN_QUOTE = rf'\A{_QUOTED_TEXT}(?:",{_UNCLOSED_RECORD})?+\z'
_CLOSES_QUOTE = rf'\A{_QUOTED_TEXT}"(?:,{_CELL})*+\r?\z'

_BLOCK_KEYS = ["path", "block"]


def read_csv_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read unparsed records from the files at or under `paths` as ``path, is_header, line``."""
    lines = materialize(_read_classified_lines(spark, paths))
    blocks = Lookup(_compute_block_context(lines), _BLOCK_KEYS)
    multiline_candidates = blocks.join(lines.drop("line"), "inner").filter(
        "start_state = 1 OR has_open_line"
    )
    headers = blocks.rows.filter("block = 0").selectExpr(
        "first_line AS line_no", "true AS is_header"
    )
    line_metadata = (
        _find_record_ends(multiline_candidates)
        .unionByName(headers, allowMissingColumns=True)
        .groupBy("line_no")
        .agg(
            F.bool_or("is_header").alias("is_header"),
            F.max("record_end").alias("record_end"),
        )
    )
    annotated = lookup_join(lines, line_metadata, ["line_no"]).withColumn(
        "is_header", null_as_false(F.col("is_header"))
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line_no", "line")))[
        "line"
    ]
    multiline_records = (
        annotated.filter(F.col("record_end").isNotNull())
        .groupBy("path", "record_end")
        .agg(
            F.bool_or("is_header").alias("is_header"),
            F.array_join(sorted_lines, "\n").alias("line"),
        )
    )
    records = annotated.filter(F.col("record_end").isNull()).unionByName(
        multiline_records, allowMissingColumns=True
    )
    line = F.col("line")
    line_without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return records.select("path", "is_header", line_without_cr.alias("line"))


def _read_classified_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read physical lines and classify their effect on the parser state (1 inside a quoted field, 0 outside).

    ``sets`` is the state after the line when that does not depend on the previous state, and ``flips`` marks a line
    that toggles the state. ``closes`` is null if an open field would stay open, true if the line would terminate its
    record, and false if the line is not a valid continuation.
    """
    lines = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )
    line = F.col("line")
    has_quote = line.contains('"')
    lines = with_columns_evaluated_once(
        lines,
        {
            "opens": has_quote & line.rlike(_OPENS_QUOTE),
            "closes": F.when(
                has_quote & ~line.rlike(_STAYS_IN_QUOTE), line.rlike(_CLOSES_QUOTE)
            ),
        },
    )
    state_from_unquoted = F.col("opens")
    state_from_quoted = F.col("closes").isNull() | (
        ~F.col("closes") & state_from_unquoted
    )
    return lines.withColumns(
        {
            "sets": F.when(
                state_from_unquoted == state_from_quoted,
                state_from_unquoted.cast("int"),
            ),
            "flips": (state_from_unquoted & ~state_from_quoted).cast("int"),
        }
    ).drop("opens")


def _quote_state_after(window: WindowSpec, initial_state: Column) -> Column:
    """Return the quote state after each row: the last state set, toggled once for each subsequent flip."""
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flips = F.sum("flips").over(cumulative)
    return (
        F.coalesce(
            F.last(F.col("sets") + flips, ignorenulls=True).over(cumulative),
            initial_state,
        )
        + flips
    ) % 2


def _next_non_null(value: Column | str, desc_window: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _compute_block_context(lines: DataFrame) -> DataFrame:
    """Compute each block's initial quote state and the later block that resolves any quoted field it leaves open."""
    line_no = F.col("line_no")
    summaries = lines.groupBy(*_BLOCK_KEYS).agg(
        F.max(F.when(F.col("sets").isNotNull(), F.struct("line_no", "sets"))).alias(
            "last_set"
        ),
        F.collect_list(F.when(F.col("flips") == 1, line_no)).alias("flip_lines"),
        F.min_by("closes", F.when(F.col("closes").isNotNull(), line_no)).alias(
            "closes"
        ),
        F.min("line_no").alias("first_line"),
        F.bool_or(F.col("sets").eqNullSafe(1) | (F.col("flips") == 1)).alias(
            "has_open_line"
        ),
    )
    later_flips = F.array_size(
        F.filter("flip_lines", lambda x: ~null_as_false(x < F.col("last_set.line_no")))
    )
    asc_window = Window.partitionBy("path").orderBy("block")
    desc_window = Window.partitionBy("path").orderBy(F.desc("block"))
    return summaries.withColumns(
        {"sets": F.col("last_set.sets") + later_flips, "flips": later_flips}
    ).select(
        *_BLOCK_KEYS,
        "first_line",
        "has_open_line",
        F.lag(_quote_state_after(asc_window, F.lit(0)), default=0)
        .over(asc_window)
        .alias("start_state"),
        _next_non_null(
            F.when(F.col("closes").isNotNull(), F.struct("block", "closes")),
            desc_window,
        ).alias("beyond"),
    )


def _find_record_ends(lines: DataFrame) -> DataFrame:
    """Return ``line_no, record_end`` for the lines of multiline records. Lines of one record share a ``record_end``.

    ``record_end`` identifies the last line by its block and its ordinal among that block's lines with non-null ``closes``.
    """
    asc_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line_no")
    desc_window = Window.partitionBy(*_BLOCK_KEYS).orderBy(F.desc("line_no"))
    lines = lines.withColumns(
        {
            "state": _quote_state_after(asc_window, F.col("start_state")),
            "decided": F.count("closes").over(
                asc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        }
    ).withColumn(
        "state_before", F.coalesce(F.lag("state").over(asc_window), "start_state")
    )
    lines = lines.withColumn("next_closes", _next_non_null("closes", desc_window))

    ends_in_quote = F.col("state") == 1
    next_closes = F.col("next_closes")
    record_end = (
        F.when(ends_in_quote & next_closes, F.array("block", F.col("decided") + 1))
        .when(
            ends_in_quote & next_closes.isNull() & F.col("beyond.closes"),
            F.array("beyond.block", F.lit(1)),
        )
        .when(
            (F.col("state_before") == 1) & F.col("closes"), F.array("block", "decided")
        )
    )
    return lines.select("line_no", record_end.alias("record_end")).dropna()
