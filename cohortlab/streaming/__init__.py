"""Incremental processing of export files as they land."""
