"""Structured Streaming jobs over landing folders.

Input arrives as files in a landing folder (the landed-lines or listing-pages layout, as
Parquet). Every job keeps its progress in a checkpoint below its output folder, so stopping
and restarting at any point resumes where it stopped, and every sink is exactly-once.
"""
