"""End-to-end jobs that read input paths and write output directories. Called by the CLI."""
