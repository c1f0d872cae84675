"""Structured Streaming jobs over the policy event topic.

Every job reads the topic from its earliest records, keeps one checkpoint
folder per query and names its per-batch outputs by batch id, so a replayed
batch overwrites its own output and a restart neither repeats nor loses a
batch.
"""
