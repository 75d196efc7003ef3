"""staffhouse: a workforce data warehouse on Apache Spark.

Delivered company, employee, review and absence files are validated line by
line, loaded into typed tables with their refused lines set aside, and
reported on, all as DataFrame plans that run unchanged on one machine or a
cluster.  Start with ``staffhouse.jobs``.
"""
