"""Readers: declared-schema tables, export manifests, CSV exports and workbooks."""
