"""End-to-end jobs that write named outputs."""
