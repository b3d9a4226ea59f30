"""Compute USD values, positions and gains from raw trades and price ticks."""
