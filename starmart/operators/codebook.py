"""Dictionary encoding of low-cardinality string columns to reduce shuffle size."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, unhex

from starmart.operators.columns import create_small_df

MAX_LABELS = 10_000


class DictionaryEncoder:
    """Encode groups of string columns as integer codes using broadcast lookup tables.

    `dictionaries` maps each code column name to a DataFrame of the labels it replaces. Each one
    must contain every combination of values in the data exactly once, including nulls. Dictionaries
    with more than `max_labels` rows are too large to broadcast, so their columns stay unencoded.
    """

    def __init__(
        self, dictionaries: Mapping[str, DataFrame], max_labels: int = MAX_LABELS
    ):
        self._numbered: dict[str, DataFrame] = {}
        for code_column, labels_df in dictionaries.items():
            # Hex-encode labels so that invalid UTF-8 survives the round trip through Python.
            hex_df = labels_df.select(*map(F.hex, labels_df.columns))
            if len(rows := hex_df.take(max_labels + 1)) <= max_labels:
                schema = {code_column: "int", **dict(labels_df.dtypes)}
                coded_rows = ((code, *row) for code, row in enumerate(rows))
                lookup_df = create_small_df(labels_df.sparkSession, schema, coded_rows)
                decoded_columns = {
                    name: unhex(name).cast("string") for name in labels_df.columns
                }
                self._numbered[code_column] = lookup_df.withColumns(decoded_columns)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace label columns with their integer codes."""
        for code_column, lookup_df in self._numbered.items():
            aliases = {
                name: f"_listed_{name}"
                for name in lookup_df.columns
                if name != code_column
            }
            join_conditions = [
                col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
            ]
            df = df.join(
                broadcast(lookup_df.withColumnsRenamed(aliases)),
                join_conditions,
                "left",
            )
            df = df.drop(*aliases, *aliases.values())
        return df

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore label columns from their integer codes, preserving row order."""
        for code_column, lookup_df in self._numbered.items():
            df = df.join(broadcast(lookup_df), code_column, "left").drop(code_column)
        return df
