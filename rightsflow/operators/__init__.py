"""Operators: DataFrame-to-DataFrame functions for every load, correction and report."""
