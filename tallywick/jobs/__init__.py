"""End-to-end jobs that read text files and produce a report."""
