"""Money arithmetic.

Amounts are whole currency units.  Totals that the reports expose as doubles
are accumulated as exact decimals and converted once at the end, so a total
never depends on how rows were split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ledger amounts are whole units or hundredths (a percent of whole units).
EXACT = "decimal(38,2)"


def net_amount(price: str = "price", quantity: str = "quantity", disc: str = "disc") -> Column:
    """price x quantity less disc percent, truncated toward zero, as a long.

    Integral division keeps the result exact for any magnitude; a NULL price
    or quantity gives NULL, a NULL discount counts as none.
    """
    return F.expr(
        f"(CAST({price} AS BIGINT) * CAST({quantity} AS BIGINT)"
        f" * (100 - COALESCE(CAST({disc} AS BIGINT), 0))) div 100"
    )


def discount_amount(price: str = "price", quantity: str = "quantity", disc: str = "disc") -> Column:
    """price x quantity x disc / 100, unrounded, as an exact decimal."""
    return F.expr(
        f"CAST(CAST({price} AS BIGINT) * CAST({quantity} AS BIGINT) * CAST({disc} AS BIGINT)"
        f" AS DECIMAL(38,0)) / 100"
    ).cast(EXACT)
