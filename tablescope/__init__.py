"""tablescope: load, profile, clean and analyse messy registry exports on Spark."""

__version__ = "0.1.0"
