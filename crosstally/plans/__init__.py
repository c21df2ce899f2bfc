"""Batch jobs that combine sources and operators: ingest, analysis and the monthly close."""
