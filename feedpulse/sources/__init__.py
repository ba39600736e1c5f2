"""Readers for stored tables, raw feeds and topics."""
