"""Storage and sinks: versioned tables, staging folders, named files, databases and web services."""
