"""DataFrame transformations that process many time series at once.

Two kinds of series need different query plans:

* A *daily* series has one row per key and day. Once deduplicated, its length is bounded by the
  date range regardless of table size, so a window partitioned by series is safe.
* A *long* series, such as an asset's ticks or the rows of all assets combined, is unbounded. It
  is aggregated before any shuffle, or split into blocks by ``longseries``.

Column names must be plain SQL identifiers. The ``_`` prefix is reserved for temporary columns.
"""
