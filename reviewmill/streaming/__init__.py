"""Structured Streaming jobs. Each resumes from the checkpoints under its output directory."""
