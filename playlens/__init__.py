"""playlens: implicit-feedback song recommendation as Spark jobs.

Play counts are cleaned, dictionary-encoded and fed to implicit ALS; saved factor
models recommend top-k tracks per listener and are compared by precision at k, mean
average precision and squared error. Every step is a DataFrame job that runs the same
on a laptop and on a cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
