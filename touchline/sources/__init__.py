"""Sources and sinks: stored tables, snapshot feeds, CSV files and JDBC."""
