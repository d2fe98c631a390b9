"""End-to-end jobs that read and write folders."""
