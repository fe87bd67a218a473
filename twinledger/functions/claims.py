"""Claims business rules shared across jobs."""

from __future__ import annotations

from twinledger import layout
from twinledger.functions.dates import is_real_date, extract_year
from twinledger.functions.digests import row_digest
from twinledger.functions.numbers import total_cents
from twinledger.functions.sql import all_of, any_null, explode_rows, literal

IS_FABRICATED = (
    f"coalesce(startswith(desynpuf_id, {literal(layout.FABRICATED_PREFIX)}), false)"
)
IS_GENUINE = f"(desynpuf_id IS NOT NULL AND NOT {IS_FABRICATED})"

# Scaling factor that the new system is suspected of applying to payments.
SUSPECTED_RATIO = 0.9

DEATH_DATE = "nullif(bene_death_dt, 0)"
REIMBURSED_CENTS = total_cents(layout.REIMBURSEMENTS)

CLAIM_YEAR = extract_year("clm_from_dt")
PAID_CENTS = total_cents(layout.PAYMENTS)
PAYMENTS_DIGEST = row_digest(layout.PAYMENTS)
HAS_INVALID_DATE = f"(NOT {all_of(map(is_real_date, layout.CLAIM_DATES))})"
LACKS_REQUIRED_FIELD = any_null(layout.REQUIRED_CLAIM_FIELDS)

# A line counts towards reimbursement if it is allowed (A), or rejected (R) or secondary (S) with an allowed charge.
LINE_QUALIFIES = f"({layout.INDICATOR} = 'A' OR ({layout.INDICATOR} IN ('R', 'S') AND {layout.ALLOWED} > 0))"


def explode_claim_lines(*fields: str) -> str:
    """Explode a claim into its 13 lines, each with `slot` and the given fields without their numeric suffix."""
    return explode_rows(
        {"slot": str(slot), **{field: f"{field}_{slot}" for field in fields}}
        for slot in range(1, layout.MAX_CLAIM_LINES + 1)
    )
