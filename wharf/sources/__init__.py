"""Readers and writers: source tables, CSV dialects, landing, staging, JDBC."""
