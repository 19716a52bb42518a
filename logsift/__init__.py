"""logsift: log analytics on Spark.

Raw text logs become DataFrames by token position or by encoder layout; the
report jobs count levels per second of day, rank seconds by errors, total the
level tokens and find the longest message per level. Around them sit writers
for reports and day-partitioned archives, data-quality checks, approximate
summaries, a level classifier, a repeatable synthetic log generator and
streaming versions of the jobs.
"""

__version__ = "0.1.0"
