"""Readers, writers and storage layouts used by the jobs."""
