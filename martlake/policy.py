"""Business parameters of the derived tables.

Transforms never read the clock: the reporting date, the cost year and the
fixed branch costs live in one frozen object that a job passes down.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    # Reporting date for recency-frequency-monetary segmentation.
    as_of: dt.date = dt.date(2025, 12, 31)
    # Orders dated on or after as_of minus this many days feed the segmentation.
    lookback_days: int = 120
    # Year of the monthly salary rows.
    salary_year: int = 2025
    # Year of the fixed branch costs.
    cost_year: int = 2025
    # Fixed branch costs in whole currency units: daily operations from
    # 2 January to 31 December, monthly utilities and IT on the first of each
    # month, and three maintenance visits a year.
    daily_operations: int = 400_000
    monthly_utilities: int = 2_000_000
    monthly_it: int = 6_000_000
    maintenance: int = 7_000_000
    maintenance_visits: int = 3
    # A maintenance visit falls on 1 January plus
    # (branch_id * 7919 + visit * 104729 + seed) mod 364 days.
    maintenance_seed: int = 0


DEFAULT_POLICY = Policy()

# Ledger descriptions; each is followed by a product, promotion, employee or
# branch name as the ledger leg states.
SALES_INCOME_TEXT = ("Sales ", " totalling ")
SHIPPING_TEXT = "expenses for shipping costs"
DISCOUNT_TEXT = "expenses for discon discount "
SALARY_TEXT = "Monthly Salary "
OPERATIONS_TEXT = "Expenses Operational Branch "
UTILITIES_TEXT = "Expenses Water and Electricity "
IT_TEXT = "IT & Technology "
MAINTENANCE_TEXT = "Maintenance, Service, and Cleaning Branch "
