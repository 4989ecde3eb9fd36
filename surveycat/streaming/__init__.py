"""Structured Streaming jobs: incremental microdata ingest and continuous search serving.

Both jobs process each micro-batch with the same batch operators used
elsewhere (``foreachBatch``) and write it to a folder named by the batch id,
overwriting that folder on replay.  Together with the query checkpoint this
makes restarts exactly-once: a batch is either absent or written once.
"""
