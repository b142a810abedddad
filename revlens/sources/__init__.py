"""Readers and writers: review tables, raw review files, run manifests and reports."""
