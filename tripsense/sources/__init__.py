"""Sources and sinks: parquet inputs, landing files, catalog tables, JDBC, topics."""
