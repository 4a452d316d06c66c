"""Ranges of calendar months."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

_MONTH = re.compile(r"[0-9]{4}-(0[1-9]|1[0-2])")


def month_index(month: str) -> int:
    """Convert a ``yyyy-MM`` month to an integer index, where consecutive months differ by one."""
    return int(month[:4]) * 12 + int(month[5:]) - 1


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of months from `first` to `last`, in ``yyyy-MM`` format."""

    first: str
    last: str

    def __post_init__(self) -> None:
        if not (
            _MONTH.fullmatch(self.first)
            and _MONTH.fullmatch(self.last)
            and self.first <= self.last
        ):
            raise ValueError(
                f"{self.first} to {self.last} is not a range of yyyy-MM months"
            )

    def __iter__(self) -> Iterator[str]:
        return (f"{index // 12:04d}-{index % 12 + 1:02d}" for index in self.numbers)

    def __len__(self) -> int:
        return len(self.numbers)

    @property
    def numbers(self) -> range:
        """The `month_index` of each month in the range."""
        return range(month_index(self.first), month_index(self.last) + 1)


STUDY_MONTHS = MonthRange("2024-01", "2026-06")
