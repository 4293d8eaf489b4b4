"""Landed tables, topic messages and the keyed snapshot store."""
