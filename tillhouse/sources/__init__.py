"""Data sources and sinks: topics, keyed tables, the warehouse and JSON files."""
