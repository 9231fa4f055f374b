"""Readers for files, databases and named job inputs."""
