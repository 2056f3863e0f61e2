"""Data sources and sinks: Parquet directories, the catalog, text files and JDBC."""
