"""End-to-end jobs, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` holds the tables in :data:`auditloom.schemas.TABLES` as ``NAME.parquet``. Jobs that
persist data also take an ``output`` directory. When rerun with the same one, a job resumes, appends
or overwrites as documented. Without one, it starts from scratch in the shared checkpoint directory.
"""
