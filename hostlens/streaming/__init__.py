"""Structured Streaming versions of the analysis.

The same normalisation, rules and window features as the batch jobs,
applied to an arriving stream of raw records (any streaming source with the
raw event schema: a landing folder of files, a message queue, ...). Every
sink is exactly-once through its checkpoint, so a stopped or failed query
resumes where it left off without duplicates.
"""
