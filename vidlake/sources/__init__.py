"""Sources and sinks: landed tables, landed CSV files, Parquet trees, JSON documents, the warehouse."""
