"""Readers and writers: named tables, dump trees, zipped CSV archives, staged tables."""
