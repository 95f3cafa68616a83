"""Readers of landed tables, message payloads, snapshots and stored job output."""
