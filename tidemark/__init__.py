"""tidemark: incremental document replication and analytics on Spark.

The library turns nested document collections into validated, typed tables,
keeps those tables current with high-water-mark upserts, rebuilds aggregate
marts from them, moves character records through CSV files and message
topics, and generates reproducible sample documents.  Every job is expressed
with DataFrame and SQL operations so that Catalyst plans it and the work is
spread over the cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
