"""Data sources and sinks: the topic, uploaded files, stored tables and the run log."""
