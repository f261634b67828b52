"""Sources and sinks: input tables, raw JSON ingest, file inventory and the
versioned Parquet warehouse."""
