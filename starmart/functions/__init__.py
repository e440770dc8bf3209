"""Column expressions for cells, text, codes, dates and measures. All run inside the JVM."""

from pyspark.sql import Column

ColumnOrName = Column | str
