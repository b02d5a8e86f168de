"""Declared source schemas, typed scans and writers."""
