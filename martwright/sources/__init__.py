"""I/O for input tables, source files, stored results, catalogs and databases."""
