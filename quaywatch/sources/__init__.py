"""Data sources and sinks: input files, stored tables, databases and alert channels."""
