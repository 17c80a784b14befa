"""Domain-agnostic join, window and graph operators that handle data skew."""
