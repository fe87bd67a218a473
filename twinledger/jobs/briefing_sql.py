"""DuckDB reference SQL for the briefing and stock answers, excluding free-text columns."""

from twinledger.jobs.common_sql import divide_half_up, money
from twinledger.jobs.comparison_sql import COMPARE_SYSTEMS, PAYMENT_MISMATCH_COLUMNS
from twinledger.jobs.findings_sql import DIVERGENCE_TOTALS, IMPACT_NOTE
from twinledger.jobs.patterns_sql import PAYMENT_RATIO_BY_SLOT
from twinledger.jobs.statistics_sql import YEARLY_TRENDS
from twinledger.jobs.validation_sql import VALIDATE_OLD_SYSTEM
from twinledger.plans.report_sql import PUBLISH_REPORT

QUESTION_CONTEXT = f"""
WITH compared AS MATERIALIZED ({COMPARE_SYSTEMS})
SELECT 'headline' AS section, item, item_value, NULL::VARCHAR AS impact FROM (
    UNPIVOT (
        SELECT COLUMNS(*)::DOUBLE FROM ({PUBLISH_REPORT}),
        (SELECT count(*) AS comparison_checks, count_if(metric_value <> 0) AS comparisons_with_findings FROM compared)
    ) ON COLUMNS(*) INTO NAME item VALUE item_value
)
UNION ALL SELECT 'failed_check', check_name, issues_found, NULL FROM ({VALIDATE_OLD_SYSTEM}) WHERE NOT passed
UNION ALL SELECT table_pair, check_name, metric_value, {IMPACT_NOTE} FROM compared c WHERE metric_value <> 0
"""


def _mean_sql(amount_col: str) -> str:
    return f"SELECT 3, 'mean_{amount_col}', {divide_half_up(f'100 * sum({money(amount_col)})', f'100 * count({amount_col})', 2)} FROM paid"


_AVERAGE_IMPACT = divide_half_up(
    f"100 * {money('total_abs_delta')}", "100 * greatest(benes_with_any_change, 1)", 2
)
_MEDIAN = divide_half_up(
    f"2 * median((100 * {money('medreimb_car')})::DOUBLE)", "200", 2
)
STOCK_ANSWERS = f"""
WITH headline AS MATERIALIZED (FROM ({PUBLISH_REPORT}), ({DIVERGENCE_TOTALS})),
    paid AS (FROM beneficiary_summary WHERE medreimb_car > 0)
SELECT 1 AS question_no, 'benes_with_any_change' AS figure, benes_with_any_change::DOUBLE AS figure_value FROM headline
UNION ALL SELECT 2, 'claims_with_pmt_changes', claims_with_pmt_changes FROM headline
UNION ALL SELECT 2, 'total_claims_pmt_divergence', total_claims_pmt_divergence FROM headline
UNION ALL SELECT 3, 'median_medreimb_car', {_MEDIAN} FROM paid
UNION ALL {_mean_sql("medreimb_car")} UNION ALL {_mean_sql("benres_car")} UNION ALL {_mean_sql("pppymt_car")}
UNION ALL SELECT 4, 'total_abs_delta', total_abs_delta FROM headline
UNION ALL SELECT 4, 'average_impact', {_AVERAGE_IMPACT} FROM headline
UNION ALL SELECT 5, unnest(['inpatient_', 'outpatient_', 'carrier_']) || data_year,
    unnest([inpatient, outpatient, carrier]) FROM ({YEARLY_TRENDS}) WHERE beneficiaries > 0
UNION ALL SELECT 6, 'mismatches', mismatches FROM ({PAYMENT_MISMATCH_COLUMNS}) WHERE column_name = 'line_nch_pmt_amt_1'
UNION ALL SELECT 6, 'at_ratio_090', at_ratio_090 FROM ({PAYMENT_RATIO_BY_SLOT}) WHERE slot = 1
"""
