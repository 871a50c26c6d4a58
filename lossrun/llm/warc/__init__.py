"""Web archives in the WARC format, compressed with a shared Zstandard dictionary."""
