"""Analyses implemented as DataFrame transformations that can be chained with ``DataFrame.transform``."""
