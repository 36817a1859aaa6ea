"""Sources and sinks: landing tables, versioned Parquet tables, CSV objects, JSON events, JDBC, catalog."""
