"""Football data pipelines, expressed as DataFrame transformations."""
