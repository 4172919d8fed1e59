"""Data loads and reports, organized by topic.

In each topic, ``queries`` contains the ``(spark, data_dir)`` entry points that run against a data
directory. The other modules contain the underlying DataFrame transformations and jobs, and each
``.sql`` file specifies the result of the query with the same name.
"""
