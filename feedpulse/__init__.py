"""feedpulse: Spark jobs for feeds of JSON posts.

Ingest raw feed lines into a topic, decode topic records, archive English
posts by minute, count records per language in tumbling windows, rank words
over sliding windows, and monitor delivery, lateness and throughput, in batch
and in Structured Streaming.  See the README for the layout.
"""

__version__ = "0.1.0"
