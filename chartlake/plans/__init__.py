"""Jobs, the semantic model and named queries over a folder of raw tables."""
