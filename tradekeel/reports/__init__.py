"""Dashboard and historical trend reports built from the check log and the audit log."""
