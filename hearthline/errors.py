"""Job exceptions and validation helpers."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame

log = logging.getLogger("hearthline")


class HearthlineError(Exception):
    """Base class for job failures that the user can fix."""


class MissingInputError(HearthlineError):
    """A required file, folder or upstream stage output does not exist."""


class SchemaError(HearthlineError):
    """An input is missing a required column."""


class DataQualityError(HearthlineError):
    """An input or output failed a data quality check."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], input_name: str
) -> None:
    """Raise `SchemaError` listing any `required_columns` that are missing from `df`."""
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in required_columns if name not in existing_columns
    ]
    if missing_columns:
        raise SchemaError(
            f"{input_name} lacks the required columns {', '.join(missing_columns)}"
        )


def raise_or_warn(message: str, strict: bool) -> None:
    """Report a failed check: raise `DataQualityError` in strict mode, otherwise log a warning."""
    if strict:
        raise DataQualityError(message)
    log.warning(message)
