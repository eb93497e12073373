"""Writers: key-value text, sharded and routed exports, save modes and compaction."""
