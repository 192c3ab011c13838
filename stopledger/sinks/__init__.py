"""Output sinks: plain folders of Parquet, CSV, JSON or text files on any file system that Spark can write to."""
