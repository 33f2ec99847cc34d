"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Rows may arrive days late or be redelivered at any time, and none may be lost, so no job sets a
watermark. Running aggregates live in Spark's on-disk keyed state, with one bit per order row seen.
A micro-batch touches only its own keys and never reads its output back, so its cost scales with
its input. The upload conversion job is the exception: it is stateless and looks up current
versions in its store's index, which has one row per book.
"""
