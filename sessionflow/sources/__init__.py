"""Readers and writers: the event lake, the topic, the raw log, the search index and the
warehouse session table. Only this package and ``streaming`` touch storage."""
