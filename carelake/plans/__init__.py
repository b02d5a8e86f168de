"""Runnable jobs: each reads a folder of source tables and returns a DataFrame."""
