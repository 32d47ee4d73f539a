"""wardflow: intensive-care time-series analytics as Spark DataFrame operators.

The package cleans irregular hospital extracts, links related stays into
encounter blocks, rebuilds the ventilator state log, aligns vitals, drugs and
labs on an hourly grid, scores first-day organ failure, evaluates mobilisation
safety rules for every patient-hour, explains failures and estimates the time
to a first eligible hour under competing risks.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
``pyspark.sql.functions``; :mod:`wardflow.plans` composes them into the three
study stages and the report queries.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
