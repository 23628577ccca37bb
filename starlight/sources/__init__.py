"""Readers and writers for the warehouse's sources and sinks."""
