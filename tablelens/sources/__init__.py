"""Readers for the raw tables, with declared schemas, and CSV loading."""

from tablelens.sources.tables import (
    CAMPAIGNS_SCHEMA,
    PARTICIPATION_SCHEMA,
    RIDES_SCHEMA,
    read_campaigns,
    read_csv,
    read_participation,
    read_rides,
    read_table,
)

__all__ = [
    "CAMPAIGNS_SCHEMA",
    "PARTICIPATION_SCHEMA",
    "RIDES_SCHEMA",
    "read_campaigns",
    "read_csv",
    "read_participation",
    "read_rides",
    "read_table",
]
