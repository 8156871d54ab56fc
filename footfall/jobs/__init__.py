"""Batch jobs that read stored inputs and write stored outputs: extract, build, analysis and the full pipeline."""
