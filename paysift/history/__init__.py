"""Measures that compare a transaction with the rest of its customer's history.

Regular customers share one shuffle, and each is processed within a single task. Hot customers,
whose history is too large for one task, are split into slices that share state through small
aggregates. Both paths are exact and produce the same values.
"""

from paysift.history.activity import RecentActivity
from paysift.history.behavior import Behavior
from paysift.history.busy import BusyCustomers, find_busy_customers
from paysift.history.facts import CustomerFacts
from paysift.history.median import EarlierMedian
from paysift.history.sequence import Novelty, OutOfOrder, Position
from paysift.history.timeline import Measure, with_measures

__all__ = [
    "Behavior",
    "BusyCustomers",
    "CustomerFacts",
    "EarlierMedian",
    "Measure",
    "Novelty",
    "OutOfOrder",
    "Position",
    "RecentActivity",
    "find_busy_customers",
    "with_measures",
]
