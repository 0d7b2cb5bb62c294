"""Readers for the input tables and the log topic, batch and streaming."""
