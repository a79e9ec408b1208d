"""External data source readers and job output tables."""
