"""Readers that load stored tables and source files into DataFrames with explicit schemas."""
