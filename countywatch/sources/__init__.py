"""Readers and writers: feed tables, landing zone, files, HTTP feeds, JDBC."""
