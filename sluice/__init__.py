"""sluice: Spark jobs that ingest, check and reconcile operational tables.

The package turns raw API responses and CSV drops into clean tables and
compares a source table with its migrated copy.  Everything is expressed with
the DataFrame API so that Catalyst plans the work and Spark distributes it.

Layout
------
``sources``    readers for stored tables and for REST endpoints
``functions``  column expressions (JSON typing, CSV splitting, UTC time, text)
``operators``  reusable DataFrame-to-DataFrame building blocks
``sinks``      safe table replacement, create-if-absent, merge and CSV archive
``plans``      the end-to-end jobs, one function per query
``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
