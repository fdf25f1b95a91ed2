"""Readers and writers: tables, roster exports, workbooks, databases and the versioned store."""
