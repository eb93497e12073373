"""Readers: landed line tables, text files, delimited formats and file listings."""
