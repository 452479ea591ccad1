"""Reading and declaring tables: named Parquet tables, managed and external
tables, partitioned tables and folders of unstructured files."""
