"""Serve multiple applications from shared tables with role-based access control."""
