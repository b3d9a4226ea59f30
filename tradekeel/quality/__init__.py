"""Data-quality checks for batches, prices and schemas, with diagnostics for failures."""
