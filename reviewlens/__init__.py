"""Spark jobs for rental-review text and trade/quote market events.

The package turns raw inputs into analysed tables:

* ``sources``   – readers for the line tables, gzip text files and landing-zone listings.
* ``functions`` – ``Column`` helpers (tokenising, quarter arithmetic, URL segments) and the
  few small Arrow-batched parsers that Spark's built-ins cannot express.
* ``operators`` – pure ``DataFrame -> DataFrame`` transforms: review parsing, word summaries,
  snapshot history, market events, link manifests, similarity and graph jobs.
* ``plans``     – end-to-end jobs that read a folder of tables, write their Parquet outputs and
  return the result as a ``DataFrame``.
* ``streaming`` – restartable Structured Streaming ingestion and monitors.
"""

__version__ = "0.1.0"
