"""Readers and writers for edge list files, input tables and atomically published output."""
