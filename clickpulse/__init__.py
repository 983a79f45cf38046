"""clickpulse: clickstream analytics on PySpark.

Decode and validate JSON web events from a topic, route rejects to a dead-letter table, store the
rest, and compute rates, daily active users, chart series and data-quality reports, in batch and
with Structured Streaming. See ``clickpulse.plans`` for the named jobs.
"""

__version__ = "0.1.0"
