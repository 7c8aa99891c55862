"""Readers and writers: tables, CSV, messages, staging folders, sinks."""
