"""Readers and writers. Paths may use any file system that Spark can access."""
