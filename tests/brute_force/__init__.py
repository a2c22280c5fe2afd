"""Slow, pure-Python reference implementations and checks for every plan.

This package shares no code with the library.
"""
