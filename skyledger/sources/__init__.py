"""Readers, writers and table storage. Paths may be any URI that Spark can access."""
