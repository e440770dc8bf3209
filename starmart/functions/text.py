"""Column expressions for cleaning text and names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
)

from starmart.functions import ColumnOrName

# Any Unicode whitespace, including tabs and no-break spaces. Spark's `trim` strips only U+0020.
SPACE = r"\p{IsWhite_Space}"

# The lookbehind lets a match begin only at the start of a whitespace run, keeping the scan linear.
_TRIM_PATTERN = rf"\A{SPACE}++|{SPACE}(?<!{SPACE}{SPACE}){SPACE}*+\z"


def strip_text(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return regexp_replace(text, _TRIM_PATTERN, "")


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace-only strings are left unchanged."""
    return nullif(text, lit(""))


def first_non_empty(*cols: ColumnOrName) -> Column:
    """Return the first value that is neither null nor empty, or null if there is none."""
    return coalesce(*map(empty_to_null, cols))


def null_sentinel(text: ColumnOrName, sentinel: str = "nan") -> Column:
    """Replace the sentinel that export tools write for missing values with null."""
    return nullif(text, lit(sentinel))


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Join the first and last name with a space and trim; null if the result is empty."""
    return empty_to_null(strip_text(concat_ws(" ", first_name, last_name)))


def split_contact(contact: ColumnOrName) -> tuple[Column, Column]:
    """Split a contact's full name into first and last name.

    The first word is the first name and the rest is the last name. A single word is treated as
    the last name, and a blank contact yields null for both.
    """
    normalized = empty_to_null(trim(regexp_replace(contact, f"{SPACE}+", " ")))
    first_word_pattern = r"\A([^ ]++) "
    first_name = empty_to_null(regexp_extract(normalized, first_word_pattern, 1))
    return first_name, regexp_replace(normalized, first_word_pattern, "")
