"""Delivery rate per customer country, updated incrementally from a stream of orders."""

from functools import cached_property

from pyspark.sql import DataFrame

from starmart.model.orders import standardize_db_orders
from starmart.model.view import with_clean_country
from starmart.operators.columns import union_all
from starmart.reports.counts import COUNT_MEASURES, aggregate_with_attributes
from starmart.reports.rankings import country_rates
from starmart.storage.location import Location
from starmart.storage.scratch import materialize
from starmart.streaming.job import StreamingJob
from starmart.streaming.state import StateTable

_STATS_SCHEMA = {
    "country_region": "string",
    **dict.fromkeys(COUNT_MEASURES, "bigint"),
    "delivery_rate": "double",
}


class CountryStatsStream(StreamingJob):
    """Aggregates a stream of `db_orders` rows by country, using a static `customers` table."""

    def __init__(self, folder: Location, customers: DataFrame):
        super().__init__(folder)
        self._customers = customers
        self._stats = StateTable(
            folder / "country_stats", _STATS_SCHEMA, "country_region"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_counts = aggregate_with_attributes(
            standardize_db_orders(batch), self._countries, "customer_code"
        )
        previous_stats = self._stats.read(before=batch_id)
        self._stats.write(
            batch_id, country_rates(union_all([previous_stats, batch_counts]))
        )

    def result(self) -> DataFrame:
        return self._stats.read()

    @cached_property
    def _countries(self) -> DataFrame:
        """Customer-to-country lookup, materialized once and reused across batches."""
        countries = with_clean_country(
            self._customers.select("customer_code", "country_region")
        )
        return materialize(countries, "customer-countries")
