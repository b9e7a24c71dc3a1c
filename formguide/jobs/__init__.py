"""Batch jobs that run the query plans and models, then write the results and reports."""
