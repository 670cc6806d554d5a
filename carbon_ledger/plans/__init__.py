"""Query plan helpers that bound task size regardless of input size or skew.

This package has no bill or project logic. Operators use it where a plain join or window would send an entire key or
group to a single task.
"""
