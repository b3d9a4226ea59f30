"""Models trained on warehouse history. They produce predictions and rankings, and modify no data."""
