"""Profile, clean, store and analyse a catalog of movies and TV shows with Spark."""

__version__ = "0.1.0"
