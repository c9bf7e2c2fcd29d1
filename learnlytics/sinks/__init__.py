"""Writers: partition-replacing, compacted, bucketed and versioned snapshot outputs."""
