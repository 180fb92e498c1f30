"""Readers and writers: fixed schemas in, contract layouts out."""
