"""Cartlake: a Bronze, Silver and Gold lakehouse for e-commerce clickstreams, built on PySpark."""

__version__ = "0.1.0"
