"""Readers for tables, text files and images, and the writer for job outputs."""
