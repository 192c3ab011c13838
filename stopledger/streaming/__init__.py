"""Structured Streaming jobs that process raw tables incrementally as files arrive.

Each call processes the files that have arrived since the last call with the same ``output_dir``, at most
``files_per_batch`` per micro-batch, and returns the stored result. If ``poll_seconds`` is set, it runs indefinitely.
Results are independent of arrival order, batching and restarts. Rows may arrive weeks late and must not be
dropped, so no watermarks are used.
"""
