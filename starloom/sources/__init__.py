"""Readers and writers: raw zone, warehouse tables, JDBC sources."""
