"""tremorflow: Spark jobs that turn social-media posts about earthquakes into structured records.

The library collects posts from a line feed with replaceable filter rules, flattens them into a raw
document store, enriches their text with places, coordinates, dates, times and magnitudes, and loads
the results into a keyed table, in batch or as a stream. Every function builds a lazy DataFrame plan;
nothing runs at import.
"""

__all__ = ["session", "schemas"]
