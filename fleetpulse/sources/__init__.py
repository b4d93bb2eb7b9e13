"""Readers for the landed feed, the report archive and the query areas."""

from fleetpulse.sources.tables import read_areas, read_feed_lines, read_positions, read_table

__all__ = [
    "read_areas", "read_feed_lines", "read_positions", "read_table",
    
]
