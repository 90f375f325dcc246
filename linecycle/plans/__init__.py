"""Batch jobs, with one package per business domain.

A job is a function ``job(spark, source, **parameters)`` that returns a DataFrame. Days and months are always
passed as parameters, never read from the system clock. Jobs that write tables take an output folder, ``out``, and
return the written data. Each job has an equivalent query in an adjacent ``.sql`` file; the tests compare their results.
"""
