"""Streaming feeds that keep reports current from appended files."""
