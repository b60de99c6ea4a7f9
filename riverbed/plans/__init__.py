"""Ready-made jobs, one module per data set: each job is a function ``(spark, folder) -> DataFrame``.

``activity`` (campaign events), ``orders`` (order binlogs and status events), ``payments``,
``sensors``, ``logins``, ``stocks``, ``words`` (text lines), ``search`` (document index) and
``delivery`` (writing to files, topics, indexes and keyed stores).  Where a job's result can be
stated in SQL, the module holds that statement beside it as ``<JOB>_SQL``.
"""
