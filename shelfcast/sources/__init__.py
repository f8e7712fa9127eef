"""Readers and writers: panel tables, landed sales files, weather answers, layers and the model registry."""
