"""Writers for batch outputs: partitioned datasets and exact text files."""
