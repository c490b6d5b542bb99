"""JVM-native column expressions for timestamps, geospatial data, JSON and sorted arrays."""
