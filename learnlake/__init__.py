"""Learning analytics on Spark: derive mastery and risk scores from raw tutoring, practice and feedback records."""

__version__ = "0.2.0"
