"""Monitoring of logged check results: incidents, decisions, fixes, alerts and human feedback."""
