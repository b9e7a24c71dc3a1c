"""Input table readers and output table storage on a shared file system."""
