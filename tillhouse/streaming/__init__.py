"""Structured Streaming counterparts of the batch jobs.

Each stream processes all available data in bounded micro-batches and then stops; the next run
resumes from its checkpoint. Streams never drop late rows, and state is kept in the stored tables
rather than in memory. A table is maintained by either its stream or the batch job, never both.
Jobs that rewrite bronze, such as a withdrawal, refuse to run on a lake where streams read from it.
"""
