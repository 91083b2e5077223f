"""Readers and writers: raw tables, delimited files, stored tables and scratch space."""
