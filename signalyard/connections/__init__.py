"""Monitoring of client connections to message servers, from raw reports to hourly rankings."""
