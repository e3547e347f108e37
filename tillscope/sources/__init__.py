"""Readers and writers for input tables, raw CSV, stored outputs and scratch space."""
