"""Manufacturing graph schema, storage, and transformations from raw rows to nodes, edges and traces."""
