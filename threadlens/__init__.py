"""PySpark analytics for data exports from question-and-answer sites."""

__version__ = "0.1.0"
