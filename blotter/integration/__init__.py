"""Merge a regional source into the master: standard steps, stricter variants, and audits of both."""
