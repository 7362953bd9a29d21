"""rentwise: short-term rental analytics and data rules as Spark jobs.

Reports, validations, writes and streams over the service's four tables (users,
listings, bookings, reviews) and its raw request batches, written with the
DataFrame API and Spark SQL so that Catalyst plans them for a cluster.
"""

from rentwise.schema import Db, Result, SPECS, TABLE_ORDER

__all__ = ["Db", "Result", "SPECS", "TABLE_ORDER"]
