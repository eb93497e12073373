"""Column-level building blocks: text rules, strict parsing and global ordering."""
