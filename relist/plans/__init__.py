"""Batch jobs. Each reads its inputs, applies operators, writes the output and reports the results."""
