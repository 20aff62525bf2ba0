"""Batch jobs for capture, loading, export, lookup and reconciliation, and the timed run that orchestrates them."""
