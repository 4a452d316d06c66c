"""Select one CSV file per month and parse each using its own header.

Headers drift between files: columns are added, dropped, duplicated and reordered. Spark's CSV reader would align the
files by position, so each line is parsed into an array of cells, which are then selected using that file's layout. This
takes a single scan regardless of the number of distinct headers.
"""

import csv
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.datasets import DATASETS, Dataset
from hearthline.functions.text import null_if_empty, quoted, sql_text
from hearthline.months import STUDY_MONTHS, MonthRange
from hearthline.operators.casting import normalize_dates_to_iso
from hearthline.operators.frames import literal_frame, with_columns_evaluated_once
from hearthline.sources.extracts import ExtractSource
from hearthline.sources.tables import NULL_TOKENS, null_if_token

# Monthly sales may also arrive as a "filled" file, which has these two extra columns of imputed coordinates.
FILLED_SUFFIX = "_filled"
FILLED_COLUMNS = ("latfilled", "lonfilled")

# Some exporters add a numeric suffix to duplicate column names, e.g. "ListPrice.1".
_NUMBERED_DUPLICATE = re.compile(r"(.+)\.[0-9]+", re.DOTALL)

# Sentinel appended to every line as an extra cell. Its position gives the cell count; an unclosed quote absorbs it into
# the quoted cell. U+FDD0 is a Unicode noncharacter, so it is not expected in source data.
_END_OF_LINE = "\ufdd0end"
_CSV_OPTIONS = {"escape": '"', "unescapedQuoteHandling": "STOP_AT_DELIMITER"}

# Longer lines have their cell count checked before parsing, which keeps the parser's maxColumns bounded.
_LONG_LINE_BYTES = 4096


def file_manifest(
    files: DataFrame,
    months: MonthRange = STUDY_MONTHS,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Build a load manifest from file names alone: ``file_name, dataset, file_month, variant, decision``.

    The decision is ``unrecognised``, ``out_of_range``, ``duplicate`` (a filled file whose month also has a normal file)
    or ``chosen``.
    """
    file_name = F.col("file_name")
    month_by_dataset = {}
    for dataset in datasets:
        suffix_pattern = f"(?:{FILLED_SUFFIX})?" if dataset.closed_deals else ""
        pattern = rf"\A\Q{dataset.file_prefix}\E([0-9]{{6}}){suffix_pattern}\.csv\z"
        month_by_dataset[dataset.name] = null_if_empty(
            F.regexp_extract(file_name, pattern, 1)
        )
    file_month = F.coalesce(*month_by_dataset.values())
    variant = F.when(file_name.endswith(f"{FILLED_SUFFIX}.csv"), "filled").otherwise(
        "normal"
    )
    parsed = files.select(
        file_name,
        F.coalesce(
            *(
                F.when(month.isNotNull(), name)
                for name, month in month_by_dataset.items()
            )
        ).alias("dataset"),
        file_month.alias("file_month"),
        F.when(file_month.isNotNull(), variant).alias("variant"),
    )
    month_window = Window.partitionBy("dataset", F.coalesce("file_month", "file_name"))
    decision = (
        F.when(F.col("dataset").isNull(), "unrecognised")
        .when(
            ~F.col("file_month").isin([month.replace("-", "") for month in months]),
            "out_of_range",
        )
        .when(
            (F.col("variant") == "filled")
            & F.bool_or(F.col("variant") == "normal").over(month_window),
            "duplicate",
        )
        .otherwise("chosen")
    )
    return parsed.withColumn("decision", decision)


def is_file_of(dataset: Dataset, month: str) -> Column:
    """Check whether ``file_name`` is the dataset's normal or filled file for a ``yyyy-MM`` month."""
    stem = dataset.file_prefix + month.replace("-", "")
    return F.col("file_name").isin(f"{stem}.csv", f"{stem}{FILLED_SUFFIX}.csv")


@dataclass(frozen=True)
class FileLayout:
    """The column layout of one monthly file, derived from its header. Positions are zero-based."""

    file_name: str
    year_month: str
    is_filled: bool
    header: tuple[str, ...]

    @cached_property
    def repeats(self) -> dict[int, str]:
        """A mapping from each duplicate column's position to the original column name."""
        duplicates = {}
        for position, name in enumerate(self.header):
            suffix_match = _NUMBERED_DUPLICATE.fullmatch(name)
            if suffix_match and suffix_match[1] in self.header:
                duplicates[position] = suffix_match[1]
            elif self.header.index(name) < position:
                duplicates[position] = name
        return duplicates

    @cached_property
    def columns(self) -> dict[str, int]:
        """A mapping from column name to position, excluding duplicates and a filled file's extra columns."""
        return {
            name: position
            for position, name in enumerate(self.header)
            if position not in self.repeats
            and not (self.is_filled and name in FILLED_COLUMNS)
        }

    @property
    def lacks_filled_columns(self) -> bool:
        """Whether the file is named as filled but is missing any of `FILLED_COLUMNS`."""
        return self.is_filled and not set(FILLED_COLUMNS) <= set(self.header)


@dataclass(frozen=True)
class MonthlyFiles:
    """The files selected for one dataset, at most one per month.

    The layout count is bounded by the requested months, so tables built from them are broadcast without a size check.
    """

    dataset: Dataset
    months: MonthRange
    layouts: tuple[FileLayout, ...]
    source: ExtractSource

    @classmethod
    def choose(
        cls,
        source: ExtractSource,
        dataset: Dataset,
        months: MonthRange = STUDY_MONTHS,
        files: DataFrame | None = None,
    ) -> "MonthlyFiles":
        """Select each month's file from `source`, or from the ``file_name`` column of `files` if provided."""
        manifest = file_manifest(
            source.names() if files is None else files, months, [dataset]
        )
        selected = sorted(
            manifest.filter(F.col("decision") == "chosen").collect(),
            key=lambda file: file.file_month,
        )
        headers = source.headers([file.file_name for file in selected])
        layouts = tuple(
            FileLayout(
                file_name=file.file_name,
                year_month=f"{file.file_month[:4]}-{file.file_month[4:]}",
                is_filled=file.variant == "filled",
                header=tuple(next(csv.reader([headers[file.file_name]]), ())),
            )
            for file in selected
        )
        return cls(dataset, months, layouts, source)

    @property
    def missing_months(self) -> list[str]:
        """The requested months that have no file."""
        covered_months = {layout.year_month for layout in self.layouts}
        return [month for month in self.months if month not in covered_months]

    @property
    def columns(self) -> list[str]:
        """The union of all files' columns, in first-seen order."""
        return list(
            dict.fromkeys(name for layout in self.layouts for name in layout.columns)
        )

    @cached_property
    def lines(self) -> DataFrame:
        """The unparsed lines: ``file_name, line``."""
        return self.source.lines([layout.file_name for layout in self.layouts])

    def cells(
        self, **selectors: Callable[[FileLayout], Iterable[int | None]]
    ) -> DataFrame:
        """Parse each line into ``file_name, line, status`` and one array of selected cells per keyword argument.

        ``status`` is ``record``, ``empty`` or ``malformed`` (more cells than the header, or an unclosed quote).
        Each selector returns the positions to read from a file. None positions, missing cells and null tokens yield null.
        """
        layouts_df = literal_frame(
            self.source.spark,
            [
                (
                    layout.file_name,
                    len(layout.header),
                    *(list(selector(layout)) for selector in selectors.values()),
                )
                for layout in self.layouts
            ],
            ", ".join(
                [
                    "file_name STRING",
                    "width INT",
                    *(f"{name} ARRAY<INT>" for name in selectors),
                ]
            ),
        )
        max_width = max((len(layout.header) for layout in self.layouts), default=0)
        parsed = with_columns_evaluated_once(
            self.lines.join(F.broadcast(layouts_df), "file_name"),
            {"split": _parse_line(max_width)},
        )

        cell_count = F.expr(f"array_position(split, {sql_text(_END_OF_LINE)}) - 1")
        status = F.when(F.col("line") == "", "empty").when(
            cell_count.between(1, F.col("width")), "record"
        )
        cell_sql = null_if_token("get(split, at)", (*NULL_TOKENS, _END_OF_LINE))
        selected_cells = {
            name: F.expr(f"transform({name}, at -> {cell_sql})") for name in selectors
        }
        array_df = parsed.withColumn("split", F.expr("array(split.*)"))
        result = with_columns_evaluated_once(
            array_df, {"status": status.otherwise("malformed"), **selected_cells}
        )
        return result.select("file_name", "line", "status", *selectors)

    def records(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return all files' records as ``file_name`` plus string columns aligned by name. Missing columns are null.

        Dates in the dataset's alternative formats are normalized to ISO 8601, the only format parsed downstream.
        """
        columns = self.columns if columns is None else columns
        aliases = _disambiguate_names(
            columns, reserved=["file_name"], preferred=self.dataset.fields
        )
        select_exprs = (
            f"get(fields, {index}) AS {quoted(alias)}"
            for index, alias in enumerate(aliases)
        )
        aligned = self.cells(fields=lambda layout: map(layout.columns.get, columns))
        records = aligned.filter(F.col("status") == "record").selectExpr(
            "file_name", *select_exprs
        )
        return normalize_dates_to_iso(records, self.dataset.date_formats)


def _parse_line(max_width: int) -> Column:
    """Parse ``line`` into a struct of its cells followed by the end-of-line sentinel, sized for the widest header."""
    line = F.col("line")
    overflow_pattern = F.concat(
        F.lit(r'\A(?:(?:"(?:[^"]++|"")*+")?+[^,]*+,){'), F.col("width"), F.lit("}+")
    )
    parsable = F.when(
        (F.octet_length(line) <= _LONG_LINE_BYTES) | ~F.rlike(line, overflow_pattern),
        line,
    )
    # Pad to the widest header to avoid the parser's slow path for lines with an unexpected number of cells.
    padded = F.concat(
        parsable,
        F.lit(f",{_END_OF_LINE}"),
        F.repeat(F.lit(","), max_width - F.col("width")),
    )
    options = {**_CSV_OPTIONS, "maxColumns": str(_LONG_LINE_BYTES + 2 * max_width + 2)}
    return F.from_csv(
        padded,
        ", ".join(f"c{position} STRING" for position in range(max_width + 1)),
        options,
    )


def _disambiguate_names(
    names: Iterable[str], reserved: Iterable[str], preferred: Sequence[str]
) -> list[str]:
    """Add numeric suffixes to names that collide in Spark, which is case-insensitive. Preferred names never change."""
    used_names = {name.lower() for name in ("", *reserved, *preferred)}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while name not in preferred and candidate.lower() in used_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names
