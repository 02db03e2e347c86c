"""Readers and writers for the site's exports and the jobs' outputs."""

from forumlens.sources.tables import read_export, read_exports

__all__ = ["read_export", "read_exports"]
