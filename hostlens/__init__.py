"""hostlens: Windows endpoint security analytics on Apache Spark.

Ingest Sysmon and Security logs, normalise them, flag suspicious activity
with a rule catalogue, summarise each host's behaviour in five-minute
windows, score those windows with a distributed isolation forest and turn
rule evidence and anomaly scores into explained verdicts and reports.
Every operator is a ``DataFrame -> DataFrame`` function.
"""

__version__ = "0.1.0"
