"""tessera: PySpark jobs and reports for identity-enrolment records and set-top-box device logs.

``tessera.sources`` reads and types the feeds, ``tessera.functions`` holds
column functions, ``tessera.operators`` shared DataFrame operators,
``tessera.plans`` the reports and batch or incremental jobs, and
``tessera.streaming`` the Structured Streaming jobs.
"""
