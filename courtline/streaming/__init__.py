"""Structured Streaming versions of the loads: landed snapshots picked up as they arrive."""
