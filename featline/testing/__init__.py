"""Helpers for comparing job results with expected-result SQL and with each other."""
