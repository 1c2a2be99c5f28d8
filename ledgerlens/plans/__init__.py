"""Jobs: each reads the tables of one folder and runs one analysis end to end.

Every job has the signature ``job(spark, tables_dir) -> DataFrame``; jobs whose
purpose includes writing a table write it under the session's shared folder
(``ledgerlens.session.shared_dir``) and return what they wrote.
"""
