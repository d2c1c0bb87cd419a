"""Reading and writing: source drops, dated CSV landing snapshots and layer tables."""
