"""Readers, staging writers, previews and chart exports."""
