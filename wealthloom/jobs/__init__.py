"""Batch jobs that read from a ``Warehouse`` and write files to an output folder.

Every job is safe to rerun after an interruption, and returns its main output as written.
"""
