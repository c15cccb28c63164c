"""Live queries: results that Structured Streaming keeps up to date as files arrive.

Subscribers receive the full current result after each micro-batch, never a changelog. Watermarks
are not used because late rows must not be dropped.
"""
