"""Structured Streaming versions of the batch jobs.

Streams reuse the batch transforms. Complete-mode results are written once
per micro-batch as an immutable snapshot folder `epoch=N` (a re-run of an
epoch after a failure rewrites the same folder, so output is idempotent), and
`latest_snapshot` reads the newest one. State and progress live in a
checkpoint folder, so a stopped query resumes without counting a row twice.
"""
