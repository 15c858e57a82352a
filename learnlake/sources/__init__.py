"""Data sources and storage: raw tables, delivered files, the streaming topic and the warehouse."""
