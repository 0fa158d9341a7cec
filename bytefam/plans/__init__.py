"""Pipelines, end-to-end jobs and the named jobs over a corpus folder."""
