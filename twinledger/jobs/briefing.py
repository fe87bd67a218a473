"""What is prepared ahead of an analyst's question: a briefing on all findings, and answers to the usual questions."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from twinledger import layout
from twinledger.functions.numbers import cents, rounded_ratio, to_wide_decimal
from twinledger.functions.sql import explode_rows, literal, named_columns
from twinledger.jobs import comparison, findings, patterns, statistics, validation
from twinledger.operators.frames import combine_single_rows, union_all
from twinledger.session import run_concurrently
from twinledger.sources.store import Store, materialize
from twinledger.sources.tables import Source, Tables, open_tables

NO_RESULTS_MESSAGE = "No results are stored yet."
STOCK_ANSWERS_TABLE = "stock_answers"
_BRIEFING_RESULTS = (validation.validation_results, comparison.comparisons)


class StockQuestion(NamedTuple):
    """A question, what its figures mean, and the SQL that gives them as (figure, value) from tables named in braces."""

    question: str
    meaning: str
    statement: str


def _build_metrics_sql(table: str, **figures: str) -> str:
    """SQL for one row per {figure: expression}."""
    rows = ", ".join(
        f"'{figure}', double({value})" for figure, value in figures.items()
    )
    return f"SELECT stack({len(figures)}, {rows}) AS (figure, value) FROM {table}"


_CHANGED_BENEFICIARY_COUNT = (
    "(SELECT greatest(max(benes_with_any_change), 1) FROM {headline})"
)
STOCK_QUESTIONS = {
    1: StockQuestion(
        "How many beneficiaries have data mismatches?",
        "Genuine beneficiaries whose birth date, coverage, or inpatient or carrier reimbursement changed",
        _build_metrics_sql("{headline}", benes_with_any_change="benes_with_any_change"),
    ),
    2: StockQuestion(
        "How many claims have payment changes?",
        "Genuine claims with a changed payment in slots 1 to 3, and the distance of the totals in slots 1 to 5",
        _build_metrics_sql(
            "{headline}",
            **{
                name: name
                for name in ("claims_with_pmt_changes", "total_claims_pmt_divergence")
            },
        ),
    ),
    3: StockQuestion(
        "What does the payment distribution look like?",
        "Carrier amounts in dollars, over the old beneficiary-years with a carrier reimbursement",
        "SELECT concat('mean_', column_name) AS figure, mean_value AS value FROM {payment_distribution}"
        " WHERE endswith(column_name, '_car') UNION ALL SELECT 'median_medreimb_car', median_value"
        " FROM {payment_distribution} WHERE column_name = 'medreimb_car'",
    ),
    4: StockQuestion(
        "What is the dollar impact per beneficiary?",
        "The distance between the systems' nine summary totals, in all and per beneficiary with a change",
        _build_metrics_sql(
            f"(SELECT total_abs_delta, {_CHANGED_BENEFICIARY_COUNT} AS changed FROM {{divergence_totals}})",
            total_abs_delta="total_abs_delta",
            average_impact=rounded_ratio(
                to_wide_decimal(cents("total_abs_delta")), "100 * changed", 2
            ),
        ),
    ),
    5: StockQuestion(
        "How do inpatient vs outpatient payments compare?",
        "The old system's reimbursement in dollars, by service and year",
        "SELECT concat(figure, '_', data_year) AS figure, value FROM {yearly_trends}"
        " UNPIVOT (value FOR figure IN (inpatient, outpatient, carrier)) WHERE beneficiaries > 0",
    ),
    6: StockQuestion(
        "What is the LINE_NCH_PMT_AMT_1 issue?",
        "Matched claims whose first-line payment changed, and genuine ones on which it was cut to 90%",
        "SELECT 'mismatches' AS figure, double(mismatches) AS value FROM {payment_mismatch_columns}"
        f" WHERE column_name = '{layout.FIRST_PAYMENT}'"
        " UNION ALL SELECT 'at_ratio_090', at_ratio_090 FROM {payment_ratio_by_slot} WHERE slot = 1",
    ),
}
# The jobs that the stock questions' SQL reads, besides `findings.headline`.
STOCK_JOBS = (
    comparison.payment_mismatch_columns,
    findings.divergence_totals,
    patterns.payment_ratio_by_slot,
    statistics.payment_distribution,
    statistics.yearly_trends,
)


def question_context(spark: SparkSession, source: Source) -> DataFrame:
    """Assemble the briefing for a question: headline figures, failed checks and every comparison with findings."""
    tables = open_tables(spark, source)
    _cache_check_results(tables)
    totals = named_columns(
        comparison_checks="count(*)",
        comparisons_with_findings="count_if(metric_value <> 0)",
    )
    headline = combine_single_rows(
        findings.headline(tables), comparison.comparisons(tables).agg(*totals)
    )
    figures = explode_rows(
        {"item": literal(name), "item_value": f"double({name})"}
        for name in headline.columns
    )
    found = findings.explained_comparisons(tables).where("metric_value <> 0")
    impact = f"left(impact, {findings.DIGEST_NOTE_LENGTH})"
    failed = named_columns(
        section="'failed_check'",
        item="check_name",
        item_value="issues_found",
        description="description",
    )
    return union_all(
        [
            headline.selectExpr("'headline' AS section", figures),
            found.select(
                *named_columns(
                    section="table_pair",
                    item="check_name",
                    item_value="metric_value",
                    impact=impact,
                )
            ),
            validation.validation_results(tables).where("NOT passed").select(*failed),
        ]
    )


def build_briefing_text(tables: Tables) -> str:
    """The whole `question_context` as one text. It has a line per check, so the configuration bounds it."""
    if any(pair.old_table not in tables for pair in layout.TABLE_PAIRS):
        return NO_RESULTS_MESSAGE
    lines = []
    if not all(tables.stored(result) is not None for result in _BRIEFING_RESULTS):
        lines.append(
            f"{NO_RESULTS_MESSAGE} These were worked out from the loaded tables just now."
        )
    rows = question_context(tables.spark, tables).collect()
    for row in sorted(
        rows, key=lambda row: (row.section != "headline", row.section, row.item)
    ):
        value = "unknown" if row.item_value is None else f"{row.item_value:,.15g}"
        lines.append(
            f"{row.section}: {row.item} is {value}. {row.impact or row.description or ''}".rstrip()
        )
    return "\n".join(lines)


def stock_answers(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Store the answers to the `STOCK_QUESTIONS`, with their figures and the read-only SQL for reviewing them."""
    stored = Store(spark, output_dir).write(
        STOCK_ANSWERS_TABLE,
        prepare_answers(open_tables(spark, source), STOCK_QUESTIONS),
    )
    return stored.select("question_no", "figure", "figure_value", "answer")


def find_stock_question_number(question: str) -> int | None:
    """The number of the stock question that has the same words, whatever their case and punctuation."""

    def bare(text: str) -> str:
        return "".join(filter(str.isalnum, text.casefold()))

    return next(
        (
            number
            for number, stock in STOCK_QUESTIONS.items()
            if bare(stock.question) == bare(question)
        ),
        None,
    )


def prepare_answers(tables: Tables, numbers: Iterable[int]) -> DataFrame:
    """Per figure of some stock questions: its value to two decimals, the `question`, `answer` and `statement`."""
    spark = tables.spark
    asked = {number: STOCK_QUESTIONS[number] for number in numbers}
    needed = sorted(
        {
            name
            for stock in asked.values()
            for name in re.findall(r"\{(\w+)}", stock.statement)
        }
    )
    jobs = {job.__name__: job for job in STOCK_JOBS}

    def compute(name: str) -> DataFrame:
        return materialize(
            jobs[name](spark, tables) if name in jobs else findings.headline(tables)
        )

    inputs = dict(zip(needed, run_concurrently(spark, compute, needed)))
    stated = "concat(figure, ' ', coalesce(format_number(figure_value, '#,##0.##'), 'unknown'))"
    listed = f"array_join(array_sort(collect_list({stated}) OVER (PARTITION BY question_no)), ', ')"
    figures = union_all(
        spark.sql(stock.statement, **inputs).select(
            *named_columns(
                question_no=str(number), figure="figure", figure_value="round(value, 2)"
            ),
            *named_columns(
                question=literal(stock.question), meaning=literal(stock.meaning)
            ),
            *named_columns(statement=literal(re.sub("[{}]", "", stock.statement))),
        )
        for number, stock in asked.items()
    )
    return figures.select(
        "*", *named_columns(answer=f"concat(meaning, ': ', {listed}, '.')")
    ).drop("meaning")


def _cache_check_results(tables: Tables) -> None:
    """Hold the checks' results for the life of `tables`, since several parts of a briefing read them."""
    missing = [result for result in _BRIEFING_RESULTS if tables.stored(result) is None]
    for result, table in zip(
        missing,
        run_concurrently(
            tables.spark, lambda result: materialize(result(tables)), missing
        ),
    ):
        tables[result.name] = table
