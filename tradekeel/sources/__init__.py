"""Data sources and sinks: warehouse, landing zone, snapshots, CSV and JDBC."""
