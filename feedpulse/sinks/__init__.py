"""Sinks: the minute archive, the count index and topics."""
