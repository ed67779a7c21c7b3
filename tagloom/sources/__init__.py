"""Table specs, readers and writers, and the map service client."""
