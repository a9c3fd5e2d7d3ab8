"""MLlib models for cases that rule-based logic does not cover."""
