"""Raw extracts: declared schemas, table readers and the CSV source format."""
