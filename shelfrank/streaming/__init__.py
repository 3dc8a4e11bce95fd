"""Structured Streaming jobs.

These jobs are called like the batch jobs and share two settings. ``batch_size`` is the number of
rows per micro-batch. ``poll_seconds`` keeps the job running until it is stopped; with or without
it, a job processes all available data before exiting. A job restarted with the same ``output_dir``
resumes from its checkpoint. No job sets a watermark, because late events are never dropped.
"""
