"""Natural keys used to match rows across the two sources."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, translate, upper

from starmart.functions import ColumnOrName
from starmart.functions.text import strip_text

# Natural key prefixes. A database customer needs one only if it has no id.
DB_CUSTOMER_PREFIX = "SQL_"
SHEET_CUSTOMER_PREFIX = "EX_"
EMPLOYEE_PREFIX = "EMP_"
REGION_PREFIX = "REG_"


def prefixed_code(prefix: str, id_col: ColumnOrName) -> Column:
    """Concatenate the prefix and an integer id in plain decimal; null if the id is null."""
    return concat(lit(prefix), id_col)


def normalize_code(code: ColumnOrName) -> Column:
    """Remove invisible characters, trim, and uppercase a code independently of the JVM locale."""
    cleaned = strip_text(regexp_replace(code, r"[\p{Cc}\p{Cf}]+", ""))
    return upper(translate(cleaned, ascii_lowercase, ascii_uppercase))
