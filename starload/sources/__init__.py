"""Sources and sinks: input tables, staged CSV and JSON files, JDBC, record and file writers."""
