"""Operators that prepare a text corpus for language-model training.

Every module holds one operator with its general interface and a job
function ``(spark, folder)`` that applies it to the ``documents`` (or
``pages``) table of a folder. ``corpus_pipeline.py`` at the top of the
repository chains five of them.
"""
