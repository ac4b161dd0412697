"""Isolation Forest training, scoring, persistence and experiments."""
