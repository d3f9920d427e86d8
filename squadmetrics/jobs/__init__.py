"""Ready-made jobs that read the raw exports from a folder."""
