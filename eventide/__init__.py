"""eventide: event-time analytics on clickstreams, web access logs, logins and orders, on Spark.

Every job is a DataFrame-to-DataFrame function that Catalyst plans as a whole; nothing is
collected to the driver. Subpackages:

- ``functions``: column expressions (strict number and time parsing, UTC labels).
- ``sources``: text, access-log, behaviour-line and topic readers and writers.
- ``operators``: reusable building blocks (sliding counts, top-N, sequence matching,
  sessions, dedup, sketches, connected components, versioned upserts).
- ``plans``: the end-to-end jobs, one function per job.
- ``streaming``: the same jobs on Structured Streaming, with exactly-once sinks.
"""

__version__ = "0.1.0"
