"""Batch jobs and reports. Each takes a session and the folder of the input tables, and returns its result.

A job that writes takes an `output_dir`; without one it writes into a new folder in the shared folder.
"""
