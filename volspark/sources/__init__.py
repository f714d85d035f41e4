"""Input tables, raw feed parsers, file sinks, versioned tables and model bundles."""
