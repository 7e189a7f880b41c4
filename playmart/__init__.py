"""A Spark song-play warehouse that builds a star schema and listening analytics from JSON feeds."""

__version__ = "0.1.0"
