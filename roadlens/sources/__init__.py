"""Sources and sinks: Parquet extracts, CSV files and raw charge lines."""
