"""Readers for the landing tables and writers for the data lake and warehouse."""
