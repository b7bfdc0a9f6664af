"""Reading trip feeds and zone lookups, and writing and reading report files."""

from cabmeter.sources.feeds import (
    TripSources,
    csv_scan,
    read_feed,
    read_raw_table,
    read_zones,
)

__all__ = ["TripSources", "csv_scan", "read_feed", "read_raw_table", "read_zones"]
