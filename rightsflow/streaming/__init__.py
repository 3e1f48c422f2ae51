"""Streaming loads that keep the fact tables and rollups current as data arrives."""
