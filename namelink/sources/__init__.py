"""Readers with declared schemas and table sinks that replace their content whole."""
