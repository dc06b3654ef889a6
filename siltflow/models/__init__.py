"""Model definitions for each source: its key, cursor, staging table and marts."""
