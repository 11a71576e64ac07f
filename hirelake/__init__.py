"""hirelake: job-posting data work as Spark DataFrame and Structured Streaming jobs.

Captured search and posting pages become a deduplicated posting store; stored
postings are judged and summarised from model replies, rendered into an outbox
of ready-to-send messages, and purged.  Every operator is a plain function over
DataFrames; the jobs in :mod:`hirelake.plans` and :mod:`hirelake.streaming`
compose them and write their results as new table folders.
"""

NS = "Не указано"  # the "not specified" marker used throughout the posting store

__all__ = ["NS"]
