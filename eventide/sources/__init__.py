"""Readers: typed tables, text lines, generators, JDBC and catalog tables."""
