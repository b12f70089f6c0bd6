"""Readers and writers: stored tables, delivered files and weather archive responses."""
