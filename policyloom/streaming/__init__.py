"""Streaming jobs that keep output tables up to date as extracts arrive.

Rows can be duplicated or arrive weeks late, and none may be dropped, so no job sets a watermark. Each job
produces the same final table regardless of arrival order, micro-batch boundaries or restarts.
"""
