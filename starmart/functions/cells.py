"""Lenient parsing of spreadsheet cells. Invalid values become null instead of raising errors."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    expr,
    floor,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)

from starmart.functions import ColumnOrName
from starmart.functions.text import SPACE, empty_to_null

_PADDING = f"{SPACE}*+"
_ID_CELL_PATTERN = rf"\A{_PADDING}([+-]?\d++)(?:\.\d++)?{_PADDING}\z"

_YEAR_PATTERN = r"((?!0000)\d{4})"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-(\d\d)-(\d\d)"
_US_DATE_PATTERN = rf"(\d\d?)/(\d\d?)/{_YEAR_PATTERN}"
_TIME_PATTERN = r"([ T](?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?)?"

# One replacement normalizes either format to year-month-day, since the other format's capture
# groups are empty. Any other text matches `.*`, leaving all groups empty and only the dashes.
_DATE_CELL_PATTERN = rf"(?s)\A(?:{_PADDING}(?:{_ISO_DATE_PATTERN}|{_US_DATE_PATTERN}){_TIME_PATTERN}{_PADDING}\z|.*)"
_DATE_REPLACEMENT = "$1$6-$2$4-$3$5"
_TIMESTAMP_REPLACEMENT = f"{_DATE_REPLACEMENT}$7"
_NO_DATE_SENTINEL = "--"

# Spreadsheets store dates as the number of days since this epoch.
_SERIAL_EPOCH = date(1899, 12, 30)


def parse_id(cell: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse the integer part of text like `17`, ` 0017 ` or `17.5`; null on overflow."""
    return empty_to_null(regexp_extract(cell, _ID_CELL_PATTERN, 1)).try_cast(data_type)


def parse_timestamp(cell: ColumnOrName) -> Column:
    """Parse `yyyy-MM-dd` or `M/d/yyyy`, with optional `H:mm[:ss[.ffffff]]`, as `timestamp_ntz`."""
    return _normalize_date_string(cell, _TIMESTAMP_REPLACEMENT).try_cast(
        "timestamp_ntz"
    )


def parse_date(cell: ColumnOrName) -> Column:
    """Parse a date from any format that `parse_timestamp` accepts."""
    return _normalize_date_string(cell, _DATE_REPLACEMENT).try_cast("date")


def date_from_serial(serial: Column) -> Column:
    """Convert a spreadsheet serial number to a date; null outside the years 1 to 9999."""
    min_serial, max_serial = (
        (bound - _SERIAL_EPOCH).days for bound in (date.min, date.max)
    )
    date_col = date_add(expr(f"DATE '{_SERIAL_EPOCH}'"), floor(serial).try_cast("int"))
    return when((serial >= min_serial) & (serial < max_serial + 1), date_col)


def _normalize_date_string(cell: ColumnOrName, replacement: str) -> Column:
    return nullif(
        regexp_replace(cell, _DATE_CELL_PATTERN, replacement), lit(_NO_DATE_SENTINEL)
    )
