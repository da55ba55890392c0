"""Declared schemas, table readers, shared working folders and staged table writers."""
