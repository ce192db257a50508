"""Data sources and sinks, including input tables, the trade topic and persisted tables."""
