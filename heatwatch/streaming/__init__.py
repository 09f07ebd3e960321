"""Structured Streaming jobs over arriving series points and export files.

Late points and corrections can change any earlier hour, event or day, so
the streaming jobs keep a readings log partitioned by site and year and, for
every micro-batch, recompute exactly the site-years the batch touches. Results
are written per batch id; a reader takes each site-year from the latest batch
that touched it. A retried or restarted batch rewrites the same partitions,
so no batch is counted twice or missed.
"""

__all__ = []
