"""Extracts from the planning database: orders, work orders, bills of materials and master data."""
