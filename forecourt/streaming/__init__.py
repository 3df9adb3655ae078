"""Structured Streaming jobs that incrementally update stored tables as raw rows arrive.

Each `start_*_stream` function starts a query on any streaming DataFrames with the raw schemas. Each `stream_*` job runs
one such query over all available files in a data folder and returns the stored result. Rerunning it with the same
`out_dir` resumes from its checkpoint.

No job uses a watermark: records can arrive months late or have mistyped future dates, and must not be dropped for that.
"""
