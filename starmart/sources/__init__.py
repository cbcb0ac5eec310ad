"""Sources and sinks: Parquet tables, headered CSV folders and relational databases over JDBC."""
