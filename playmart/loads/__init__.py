"""Batch loads that populate, refresh and update the warehouse."""
