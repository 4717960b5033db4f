"""Structured Streaming jobs: the topic into the lake and the search index, the live
panels and sessions, and a lake that holds every event once.

Triggers are keyword arguments of ``DataStreamWriter.trigger``: ``{"processingTime": "30
seconds"}`` for the lake, ``{"processingTime": "5 seconds"}`` for the index and the panels,
``{"availableNow": True}`` for a catch-up run that stops when the topic is drained. Every
query has its own checkpoint folder, kept apart from its data.
"""
