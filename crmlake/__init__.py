"""crmlake: a Spark-native CRM sales warehouse.

Raw CRM exports (activities, a deal change log, users and three small lookups) are
landed as text tables, cleaned into typed staging tables, checked, and turned into a
star schema: type-2 user and deal-history dimensions, lookup dimensions, and activity
and deal facts with running metrics.  Every step is an ordinary DataFrame plan, so it
scales with the cluster rather than with one machine.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
