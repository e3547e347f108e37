"""Schedulable batch jobs that read from the given paths and write their results."""
