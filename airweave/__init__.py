"""airweave: air-quality sensor and station data on Spark.

Gas-sensor nodes send wide JSON packets; a registry keeps nodes and the
sensor fitted in each slot with its full history; two station feeds
(hourly CSV bulletins and JSON observation responses) land in one keyed
observation table. Every job here is a DataFrame -> DataFrame function
with I/O at the edges, so Catalyst plans the joins, shuffles and scans.
"""

from airweave.session import configure

__all__ = ["configure"]
