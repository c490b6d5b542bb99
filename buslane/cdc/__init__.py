"""Change data capture: writing, reading, applying and auditing the report table's changes."""
