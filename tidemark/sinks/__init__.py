"""Writers: versioned tables, CSV files, topics and JDBC targets."""

from tidemark.sinks.versioned import Version, VersionedTable

__all__ = ["Version", "VersionedTable"]
