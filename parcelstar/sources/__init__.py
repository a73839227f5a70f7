"""Table sources and sinks: Parquet directories, CSV extracts, the warehouse and JDBC."""
