"""Tests for reading landed tables, CSV files and relational databases."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from starmart.sources.landed import LandedTables
from tests.support.frames import rows_of


def test_missing_column_reads_as_null_and_missing_table_raises(spark, tmp_path):
    pq.write_table(
        pa.table({"region_id": [1], "extra": [2]}), tmp_path / "db_regions.parquet"
    )
    tables = LandedTables(spark, str(tmp_path))
    assert list(tables) == ["db_regions"]
    assert rows_of(tables["db_regions"]) == [(1, None)]
    assert tables.as_stored("db_regions").columns == ["region_id", "extra"]
    with pytest.raises(AnalysisException, match="db_orders"):
        tables["db_orders"]
