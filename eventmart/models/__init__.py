"""Predictive and explanatory models trained on the event log."""
