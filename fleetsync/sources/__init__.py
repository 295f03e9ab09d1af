"""Sources and sinks: landed pages, stored Parquet and CSV tables, the publish step."""
