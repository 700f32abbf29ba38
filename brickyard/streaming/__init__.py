"""Incremental versions of the warehouse loads, on Spark Structured Streaming.

Raw extracts arrive as files in a folder.  Every job keeps its progress and
state in a checkpoint folder, so a stopped job restarts where it left off and
processes each file exactly once.
"""
