"""Models trained on historical reports. Each is saved after fitting and loaded for scoring."""
