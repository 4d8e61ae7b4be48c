"""Audits that trace missing, duplicated or conflicting report rows back to the sources."""
