"""fleetpulse: Spark jobs over a public-transit vehicle-position feed.

The package turns landed JSON position messages into typed reports and answers
questions about active vehicles: which are inside an area, which reached their
final stop, which are recovering from a delay, how delays move over sliding
windows, and how regularly each vehicle reports.  Every function is a
DataFrame -> DataFrame transformation meant to compose with ``df.transform``;
the same logic serves batch reads and Structured Streaming.
"""

__all__ = ["schema", "session"]
