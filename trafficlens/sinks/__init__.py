"""Table writers for loads, merges, upserts and compaction."""
