"""Structured Streaming jobs.

Each job stores its checkpoint under ``output``, so rerunning it with the same folders resumes where it stopped.
By default a job processes all available data and returns the result; with ``Pace(follow=True)`` it keeps running.
"""
