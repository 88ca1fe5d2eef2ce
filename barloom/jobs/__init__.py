"""Batch jobs that write output files: export, validate, overlay, build, release, promote and upload."""
