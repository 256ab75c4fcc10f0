"""Domain-independent DataFrame operators. None of them requires a group to fit in a single task."""
