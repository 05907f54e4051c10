"""Readers and writers for input tables, file directories, stored results and the client registry."""
