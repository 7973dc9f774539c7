"""Tables that jobs write to and read back, safe against replayed and failed writes."""
