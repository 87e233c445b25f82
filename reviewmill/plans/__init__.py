"""Batch jobs: monitor, load, summary, the end-to-end pipeline, single jobs, and a dashboard.

Each job writes under an output directory that identifies the run. Rerunning a job with the same
directory resumes it idempotently, without data loss or duplicate processing.
"""
