"""Reports updated incrementally with Structured Streaming.

Each ``start_*`` function takes a streaming DataFrame and an output directory, which also holds the
checkpoint. Restarting with the same directory resumes the query with exactly-once semantics.
No watermarks are used, so late data is never dropped.

The ``stream_*`` queries run a report on a table in a data directory; see :meth:`runner.Report.run`.
"""
