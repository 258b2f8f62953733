"""The retail jobs and reports, one package per domain.

In each package, the topic modules transform DataFrames or maintain stored tables, ``jobs`` contains entry points
that take ``(spark, data_dir)``, and ``sql`` provides the equivalent reference SQL for the tests.
"""
