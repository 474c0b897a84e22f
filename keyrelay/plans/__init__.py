"""Alarm and command logic, implemented as DataFrame transformations."""
