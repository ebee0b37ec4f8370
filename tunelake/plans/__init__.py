"""Batch jobs that build the lake and keep it current."""
