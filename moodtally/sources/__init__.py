"""Readers and writers with declared schemas: tables, CSV corpus, text lines,
JSON statuses, and the versioned key-bucketed tally store."""
