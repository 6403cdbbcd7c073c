"""Domain-agnostic DataFrame operators that take keys and columns as arguments."""
