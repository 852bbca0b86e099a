"""Batch jobs that execute plans, write the results and log their findings."""
