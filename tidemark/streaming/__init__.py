"""Structured Streaming forms of the jobs.

Every job here is a function that takes a streaming DataFrame (or a folder to watch)
and returns a started ``StreamingQuery`` writing to an output table, with its progress
and state kept in a checkpoint folder so it can be stopped and restarted.
"""
