"""Readers and writers: project tables, CSV uploads, the versioned store."""
