"""Batch and streaming readers, and result storage."""
