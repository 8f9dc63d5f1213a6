"""Readers and writers: stored tables, raw text lines, feature dictionaries, job specs."""
