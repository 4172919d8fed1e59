"""Structured Streaming jobs that incrementally update stored tables.

POS data can arrive weeks late and must not be dropped, so no job uses a watermark. Each
``start_*_stream`` function takes streaming DataFrames and an output folder and returns the running
query; ``queries`` uses them to backfill from the tables in a data folder.
"""
