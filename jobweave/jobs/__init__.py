"""Batch jobs that execute plans and commit the results to a store."""
