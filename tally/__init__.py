"""tally: Spark jobs for delimited arrival records, song-play streams,
wide-column cell tables, multi-producer work queues and barrier logs.

Every job is a function from DataFrames (or a data folder) to a DataFrame,
written with the DataFrame API so Catalyst plans it and the JVM runs it.
"""

__all__ = ["session"]
