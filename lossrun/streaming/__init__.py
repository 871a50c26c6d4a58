"""Structured Streaming jobs.

By default, a job processes all available data and stops. Reruns with the same output directory
process only new files, so scheduled runs update the tables incrementally. Pass a trigger interval
as ``every`` to keep the job running and process records as they arrive.
"""
