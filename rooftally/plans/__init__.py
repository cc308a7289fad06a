"""Batch pipelines composed from operators, with entry points that take storage paths."""
