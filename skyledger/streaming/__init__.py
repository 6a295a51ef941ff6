"""Structured Streaming jobs that incrementally update stored tables from messages and files.

Messages may be duplicated, out of order or weeks late, and none may be dropped. The jobs therefore
use no watermarks, and their final tables do not depend on how the input was batched.
"""
