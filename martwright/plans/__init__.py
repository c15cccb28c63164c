"""Predefined jobs and reports, grouped by domain.

Functions that take ``(spark, sf_dir)`` are complete queries over the tables in a source directory.
The others take DataFrames and also work on published marts. Queries that can be expressed in SQL
have a ``.sql`` file of the same name alongside them; see ``martwright.expected``.
"""
