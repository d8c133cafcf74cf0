"""End-to-end pipelines, from input paths to output tables."""
