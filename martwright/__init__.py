"""Build, validate, publish and serve analytics marts with PySpark."""

from martwright.session import build_session

__all__ = ["build_session"]
__version__ = "0.1.0"
