"""Jobs: collection specs, incremental sync, marts and reports."""
