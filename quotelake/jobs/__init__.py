"""Batch jobs. Each reads the upstream job's output, is safe to rerun at any time, and writes a manifest."""
