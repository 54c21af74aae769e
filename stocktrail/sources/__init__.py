"""Readers and writers: stored tables, listing pages, landed batch files and the published lake."""
