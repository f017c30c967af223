"""Declared schemas and readers for exports and reference tables."""

from cohortlab.sources.tables import (
    EXPORT_SCHEMA,
    read_export,
    read_table,
)
