"""DataFrame -> DataFrame building blocks for indicator panels."""
