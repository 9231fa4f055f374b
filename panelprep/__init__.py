"""Spark jobs that turn raw lending records and yearly country indicators into feature tables.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` and ``sinks`` the
connectors, ``plans`` the batch jobs built from them and ``streaming`` the jobs that consume the change feed.
The optional subpackage ``llm`` prepares text corpora for training language models.
"""
