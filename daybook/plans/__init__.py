"""Entry points. Each takes a SparkSession and a data directory, and returns a DataFrame.

They read the input tables and compose the library's transformations. Dates and other settings
are optional arguments whose defaults are in ``daybook.policy``. Those that write output take an
``output_dir``, which defaults to a new directory under the cluster's shared directory.
"""
