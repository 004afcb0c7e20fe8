"""Rental agency reports on clients, staff and property listings."""
