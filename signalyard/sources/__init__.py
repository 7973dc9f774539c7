"""File readers, writers and parsers that convert raw lines into typed rows."""
