"""Structured Streaming jobs that apply business rules to new rows as they arrive.

Each job processes all new files, stops, and returns its output table.
When restarted on the same stores, it resumes from its checkpoint.
"""
