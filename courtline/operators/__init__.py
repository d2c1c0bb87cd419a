"""Operators built from DataFrame primitives: current versions, upserts, replays, graphs."""
