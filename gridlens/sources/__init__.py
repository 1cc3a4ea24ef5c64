"""Readers, validation of raw rows and staged table writes."""
