"""Readers for topics, tables and text files."""
