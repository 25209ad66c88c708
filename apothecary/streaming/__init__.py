"""Incremental variants of the batch jobs, on Structured Streaming.

Both streams use ``foreachBatch`` with writes keyed by the micro-batch id, so a batch replayed
after a failure overwrites exactly what its first attempt wrote; the stream's checkpoint
(in the shared checkpoint folder) records which batches are done, so a restart resumes.
"""
