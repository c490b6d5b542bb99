"""Change-data capture, a versioned lake table and route analytics for bus GPS reports."""

__version__ = "0.1.0"
