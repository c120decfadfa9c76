"""Batch jobs.

Each job takes a SparkSession and the ``source`` folder of its input tables, and returns its result. Jobs that also
write files take an ``output`` folder, which defaults to a new scratch folder. A job's steps are
DataFrame transformations defined in the same module, so they can be used independently.
"""
