"""Jobs: functions of ``(spark, data_dir)`` that read the raw tables of a folder and return a DataFrame.

Jobs that store tables write them below :func:`appmart.session.workspace`.
"""
