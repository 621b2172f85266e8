"""Entry points for running each report and job against an input data directory.

A plan is a function that takes a SparkSession and that directory and returns a DataFrame. Plans that
write data also accept an ``output`` directory. If it is omitted, they use a new directory under
``spark.checkpoint.dir`` that exists for the lifetime of the application.
"""
