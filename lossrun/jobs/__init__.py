"""End-to-end jobs that train models or compute metrics and write a directory of reports."""
