"""Schemas, lake reads, stored tables and JDBC sources and sinks."""
