"""Application tables: authors and their articles, and users and their roles."""
