"""Readers and writers: input tables, landing files, published layer tables."""
