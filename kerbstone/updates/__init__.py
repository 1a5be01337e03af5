"""Batch jobs that merge corrections, late reports and withdrawals into the stored tables."""
