"""Structured Streaming jobs that keep warehouse tables up to date between daily runs.

No job sets a watermark: corrections and backfill fetches arrive days late and must not be dropped.
"""
