"""Composed loads: the daily estimate load, monthly statement loads and the month rebuild."""
