"""starmart: a Spark-native toolkit for turning flat user exports into a dimensional warehouse.

It profiles and cleans raw exports, splits them reproducibly, normalizes them into lookup and
entity tables, builds star schemas with gap-free surrogate keys and versioned dimensions, keeps
change history, validates loads and answers analytical reports, all as DataFrame jobs that
Catalyst plans and the cluster runs.
"""

__version__ = "0.1.0"
