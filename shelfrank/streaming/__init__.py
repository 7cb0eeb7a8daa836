"""Structured Streaming jobs over the review topic.

Events can arrive years late and must still be processed, so no job sets a watermark. Every job resumes
from its checkpoint and, except for online learning, results are independent of micro-batch boundaries.
"""
