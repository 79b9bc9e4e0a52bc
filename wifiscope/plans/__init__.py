"""End-to-end jobs: read bronze, run operators, store products."""
