"""Typed readers and writers for the catalogue, credits, price index, scoring
requests, served predictions and the experiment run log."""

from marquee.sources.tables import (
    SCHEMAS,
    read_csv_table,
    read_table,
    write_csv_table,
)
