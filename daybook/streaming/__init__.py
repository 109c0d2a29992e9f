"""Structured Streaming jobs that update results incrementally as rows arrive.

Corrections can arrive months late and years get mistyped, so no job here uses a watermark: late
data is never dropped. Each job stores its checkpoint and tables under one ``folder`` and resumes
from that checkpoint when restarted with the same folder.
"""
