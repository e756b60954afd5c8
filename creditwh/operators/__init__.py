"""Per-table and cross-table DataFrame jobs."""
