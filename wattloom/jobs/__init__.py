"""Batch jobs that read from an input location and write results to an output location."""
