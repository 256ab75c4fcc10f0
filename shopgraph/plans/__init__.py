"""Multi-step jobs: full loads, incremental loads by delivery, import folders, the event store and quality checks."""
