"""Data sources and sinks: raw file deliveries, staging tables and the warehouse."""
