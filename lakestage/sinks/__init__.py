"""Writing lake tables and keeping them tidy."""

from lakestage.sinks.overwrite import OverlapError, overwrite

__all__ = ["OverlapError", "overwrite"]
