"""Scoring, monitoring and training on streams.

Each function starts its queries and stores their checkpoints and output under one ``work_dir``.
Restarting with the same directory resumes from the checkpoints with exactly-once semantics. By
default, queries process the available files and stop; with ``every="1 minute"`` they keep running
on a processing-time trigger.
"""
