"""Table maintenance: retention, compaction, archiving, repair and derived tables."""
