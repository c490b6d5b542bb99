"""Analytics over the report history. Each expects reports with the source table's column types."""
