"""Readers and writers: input tables, CSV feed lines, sparse text lines, models."""
