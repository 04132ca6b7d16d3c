"""Declared schemas, readers and landing jobs for the raw inputs."""
