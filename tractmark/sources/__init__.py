"""Readers and writers: input tables, raw file formats, output tables and scratch space."""
