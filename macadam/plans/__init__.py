"""Predefined jobs that run on a data directory (see :class:`macadam.sources.tables.DataFolder`).

Every job is a function of ``(spark, data_dir)`` that returns a flat DataFrame. Jobs that write output
also take a dedicated ``output_dir``; if it is omitted, they write to a scratch directory that is deleted when
the application exits. Jobs that can be expressed in plain SQL have a reference ``.sql`` file of the same name.
"""
