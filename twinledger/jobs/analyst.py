"""Read-only SQL over the stored tables, for ad hoc queries and natural-language questions."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, lit, struct, to_json

from twinledger import layout
from twinledger.functions.sql import json_object, literal, named_columns, is_in, quote
from twinledger.jobs import (
    briefing,
    comparison,
    discrepancies,
    drift,
    findings,
    matching,
    patterns,
    reconciliation,
    release,
    statistics,
    validation,
)
from twinledger.operators.comparison import (
    AMOUNT_CHECKS,
    FIELD_CHECKS,
    find_changed_cells,
)
from twinledger.operators.frames import create_literal_df
from twinledger.operators.preview import Preview, preview_sql
from twinledger.sources.store import Store
from twinledger.sources.tables import Source, Tables, open_tables

# Salt claim IDs by beneficiary to avoid data skew when many beneficiaries share the same claim ID.
PHANTOMS_PER_BENEFICIARY = """
WITH held AS (
    SELECT desynpuf_id, clm_id, pmod(hash(desynpuf_id), 256) AS salt, count(*) AS copies
    FROM new_carrier_claims WHERE desynpuf_id IS NOT NULL GROUP BY desynpuf_id, clm_id
), unknown AS (
    SELECT clm_id, explode(salts) AS salt FROM (
        SELECT clm_id, collect_set(salt) AS salts
        FROM (SELECT clm_id, salt FROM held UNION ALL SELECT string(clm_id), NULL FROM carrier_claims)
        GROUP BY clm_id HAVING clm_id IS NULL OR every(salt IS NOT NULL)
    )
)
SELECT /*+ MERGE(unknown) */ desynpuf_id, sum(copies) AS phantom_claims
FROM held SEMI JOIN unknown ON held.clm_id <=> unknown.clm_id AND held.salt = unknown.salt
GROUP BY desynpuf_id
ORDER BY phantom_claims DESC, desynpuf_id
"""
DEFAULT_QUESTION = "Which field has the most mismatches, and how did its values change?"
MAX_STATEMENTS_PER_QUESTION = 5
FALLBACK_ANSWER = "This question cannot be answered: it names no compared column and none of the known topics."

# Derived tables that can be queried alongside the loaded ones. Each is built only if the statement references it.
STORED_RESULTS = (
    matching.beneficiary_matches,
    matching.claim_matches,
    discrepancies.pair_details,
    reconciliation.old_reconciliation,
    validation.validation_results,
    comparison.comparisons,
    findings.headline,
)
JOB_VIEWS = (
    *briefing.STOCK_JOBS,
    comparison.aggregate_divergence,
    comparison.field_mismatches,
    comparison.schema_diff,
    discrepancies.discrepancy_by_state,
    discrepancies.discrepancy_by_year,
    drift.provider_panel_stability,
    findings.analysis_findings,
    matching.fabricated_beneficiaries,
    matching.match_rates,
    matching.phantom_claims,
    patterns.payment_ratio_histogram,
    reconciliation.reconciliation_checks,
    release.acceptance_hard_gates,
    statistics.condition_prevalence,
)
_COLUMN_CHECKS = (FIELD_CHECKS, AMOUNT_CHECKS)
_SEARCHABLE_COLUMNS = [
    (pair, column)
    for pair, schema in zip(
        layout.TABLE_PAIRS, (layout.SUMMARY_SCHEMA, layout.CLAIM_SCHEMAS["old"])
    )
    for column in schema.names
    if column not in pair.keys
]


@dataclass(frozen=True)
class Topic:
    """A question topic with its keyword prefixes, related comparison category and SQL statement."""

    cues: tuple[str, ...]
    category: str | None
    statement: str


# Ties go to the first topic listed. The `focus_changes` view holds the changed cells of the selected column.
TOPICS = {
    "accuracy": Topic(
        ("accura", "overall", "summar", "critical"),
        "field_level",
        "SELECT * FROM analysis_findings",
    ),
    "changed_values": Topic(
        ("field", "mismatch", "value", "before", "pattern"),
        "field_level",
        "SELECT column_name, old_value, new_value, count(*) AS records FROM focus_changes"
        " GROUP BY ALL ORDER BY records DESC, old_value, new_value",
    ),
    "payment_ratios": Topic(
        ("ratio", "scal", "systematic", "90"),
        "aggregate",
        "SELECT * FROM payment_ratio_histogram ORDER BY place",
    ),
    "payment_sizes": Topic(
        ("distribut", "median", "quartile", "outlier"),
        None,
        "SELECT * FROM payment_distribution ORDER BY column_name",
    ),
    "services": Topic(
        ("inpatient", "outpatient"),
        None,
        "SELECT * FROM yearly_trends ORDER BY data_year",
    ),
    "payment_changes": Topic(
        ("payment", "paid"),
        "aggregate",
        "SELECT * FROM payment_ratio_by_slot ORDER BY slot",
    ),
    "reconciliation": Topic(
        ("reconcil", "gap"),
        None,
        "SELECT * FROM reconciliation_checks ORDER BY check_name",
    ),
    "providers": Topic(
        ("provider", "physician", "patient"),
        None,
        "SELECT *, old_patients - shared_patients AS lost_patients FROM provider_panel_stability"
        " ORDER BY lost_patients DESC, provider",
    ),
    "money": Topic(
        ("dollar", "financial", "diverge", "reimburse", "amount", "overstat"),
        "aggregate",
        "SELECT table_pair, column_name, old_sum, new_sum, sum_diff FROM aggregate_divergence"
        " ORDER BY abs_sum_diff DESC, column_name",
    ),
    "phantoms": Topic(
        ("phantom", "extra"),
        "row_level",
        "SELECT origin, count(*) AS claims, round(sum(total_payment), 2) AS paid FROM phantom_claims"
        " GROUP BY origin ORDER BY origin",
    ),
    "test_records": Topic(
        ("fabricat", "zz", "test", "inject"),
        "row_level",
        "SELECT * FROM fabricated_beneficiaries ORDER BY claim_payments DESC, desynpuf_id",
    ),
    "volumes": Topic(
        ("match", "missing", "volume", "records"),
        "row_level",
        "SELECT * FROM match_rates ORDER BY table_pair",
    ),
    "years": Topic(
        ("year", "stable", "vary"),
        "field_level",
        "SELECT * FROM discrepancy_by_year ORDER BY summary_year",
    ),
    "states": Topic(
        ("state", "geograph", "region"),
        "field_level",
        "SELECT * FROM discrepancy_by_state WHERE worst_place IS NOT NULL ORDER BY worst_place",
    ),
    "conditions": Topic(
        ("chronic", "condition", "prevalen"),
        None,
        "SELECT * FROM condition_prevalence ORDER BY flag_column, summary_year",
    ),
    "schemas": Topic(
        ("schema", "type", "layout"),
        "schema",
        "SELECT * FROM schema_diff WHERE status <> 'same' ORDER BY column_name",
    ),
    "failed_checks": Topic(
        ("valid", "check", "fail", "quality"),
        None,
        "SELECT check_name, description, issues_found, issue_pct FROM validation_results WHERE NOT passed"
        " ORDER BY issues_found DESC, check_name",
    ),
    "readiness": Topic(
        ("ready", "readiness", "release", "cutover", "production", "risk"),
        "aggregate",
        "SELECT * FROM acceptance_hard_gates ORDER BY gate",
    ),
}

# Generates SQL from a question, the briefing text and the errors from previous attempts.
SqlGenerator = Callable[[str, str, Sequence[str]], str]


def adhoc_sql_preview(
    spark: SparkSession, source: Source, statement: str = PHANTOMS_PER_BENEFICIARY
) -> DataFrame:
    """Run a read-only statement over the tables and return at most 50 rows with a `truncated` flag.

    If the statement attempts a write or fails, return a single row with an `error` message instead.
    """
    preview = _preview_statement(open_tables(spark, source), statement)
    return (
        create_literal_df(spark, "error string", [[preview.error]])
        if preview.error
        else preview.rows
    )


def answer_data_question(
    spark: SparkSession,
    source: Source,
    question: str = DEFAULT_QUESTION,
    sql_generator: SqlGenerator | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Answer a question with the relevant finding, the executed SQL and the result rows as JSON.

    Stock questions get their predefined answer, read from `output_dir` if available. Other questions are
    matched to one of the `TOPICS` by keyword. The column to inspect is the one named in the question, or else
    the one from the topic's largest finding. Questions that match no topic get `FALLBACK_ANSWER`. An optional
    `sql_generator`, such as an LLM, generates the SQL from the full briefing instead and is retried on SQL errors.
    """
    tables = open_tables(spark, source)
    if question_no := briefing.find_stock_question_number(question):
        return _answer_stock_question(tables, question, question_no, output_dir)
    topic = choose_topic(question)
    tokens = _words(question)
    if topic is None and sql_generator is None:
        placeholder_df = create_literal_df(
            spark, "place int, answer string, truncated boolean", [(1, None, False)]
        )
        return _add_context_columns(
            placeholder_df, question, None, FALLBACK_ANSWER, None
        )

    context = briefing.build_briefing_text(tables) if sql_generator else ""
    top_finding = (
        _find_largest_finding(tables, TOPICS[topic].category, tokens) if topic else None
    )
    errors = []
    for _ in range(MAX_STATEMENTS_PER_QUESTION if sql_generator else 1):
        statement = (
            sql_generator(question, context, tuple(errors))
            if sql_generator
            else TOPICS[topic].statement
        )
        if "focus_changes" in _words(statement):
            _get_focus_column_changes(
                tables, tokens, top_finding
            ).createOrReplaceTempView("focus_changes")
        preview = _preview_statement(tables, statement)
        if not preview.error:
            return _add_context_columns(
                _rows_to_json(preview.rows),
                question,
                topic,
                _describe(top_finding),
                statement,
            )
        errors.append(preview.error)
    raise ValueError(f"no statement answered the question: {errors[-1]}")


def choose_topic(question: str) -> str | None:
    """Return the topic with the most keyword matches, if any; mentioning a column boosts 'changed_values'."""
    tokens = _words(question)
    scores = {
        name: sum(token.startswith(topic.cues) for token in tokens)
        for name, topic in TOPICS.items()
    }
    scores["changed_values"] += 2 * any(
        column in tokens for _, column in _SEARCHABLE_COLUMNS
    )
    return max(scores, key=scores.get) if any(scores.values()) else None


def _answer_stock_question(
    tables: Tables, question: str, question_no: int, output_dir: str | None
) -> DataFrame:
    store = Store(tables.spark, output_dir)
    if store.has(briefing.STOCK_ANSWERS_TABLE):
        metrics_df = store.read(briefing.STOCK_ANSWERS_TABLE).where(
            f"question_no = {question_no}"
        )
    else:
        metrics_df = briefing.prepare_answers(tables, [question_no])
    return metrics_df.select(
        *named_columns(
            question=literal(question),
            topic="'stock'",
            finding="answer",
            statement="statement",
        ),
        *named_columns(
            place="row_number() OVER (PARTITION BY question_no ORDER BY figure)"
        ),
        *named_columns(
            answer=json_object({"figure": "figure", "value": "figure_value"}),
            truncated="false",
        ),
    )


def _find_largest_finding(
    tables: Tables, category: str | None, tokens: set[str]
) -> Row | None:
    """Return the largest finding for the columns named in the question, or for the category if none are named."""
    if category is None:
        return None
    checks = [
        kind.prefix + column
        for _, column in _SEARCHABLE_COLUMNS
        for kind in _COLUMN_CHECKS
        if column in tokens
    ]
    predicate = (
        is_in("check_name", checks) if checks else f"category = {literal(category)}"
    )
    findings_df = findings.explained_comparisons(tables).where(
        f"metric_value <> 0 AND {predicate}"
    )
    return findings_df.orderBy(desc("metric_value"), "table_pair", "position").first()


def _preview_statement(tables: Tables, statement: str) -> Preview:
    """Register the referenced tables as temp views (all loaded tables for SHOW) and preview the statement."""
    tokens = _words(statement)
    views = {
        name: tables[name]
        for name in tables.names()
        if name.lower() in tokens or "show" in tokens
    }
    views |= {
        result.name: result(tables)
        for result in STORED_RESULTS
        if result.name in tokens
    }
    views |= {
        job.__name__: job(tables.spark, tables)
        for job in JOB_VIEWS
        if job.__name__ in tokens
    }
    for name, df in views.items():
        df.createOrReplaceTempView(quote(name))
    return preview_sql(tables.spark, statement)


def _get_focus_column_changes(
    tables: Tables, tokens: set[str], finding: Row | None
) -> DataFrame:
    """Return one column's changed cells, preferring the question's column, then the finding's, then the first."""
    finding_key = finding and (finding.table_pair, _get_finding_column(finding))
    comparable_pairs = tables.comparable()
    candidates = [
        (pair, column)
        for pair, column in _SEARCHABLE_COLUMNS
        if pair in comparable_pairs
    ]
    pair, column = max(
        candidates,
        key=lambda item: (item[1] in tokens, (item[0].name, item[1]) == finding_key),
    )
    return find_changed_cells(
        tables.pairing(pair),
        [column],
        [
            *layout.SUMMARY_AMOUNTS,
            *layout.expand_numbered_columns(*layout.LINE_AMOUNTS),
        ],
    )


def _rows_to_json(df: DataFrame) -> DataFrame:
    value_columns = df.columns[1:-1]
    renamed_df = df.toDF(
        "place", *(f"value_{index}" for index in range(len(value_columns))), "truncated"
    )
    row_struct = struct(
        *(col(f"value_{index}").alias(name) for index, name in enumerate(value_columns))
    )
    answer_col = to_json(row_struct, {"ignoreNullFields": "false"}).alias("answer")
    return renamed_df.select("place", answer_col, "truncated")


def _add_context_columns(
    df: DataFrame, question: str, topic: str | None, finding: str, statement: str | None
) -> DataFrame:
    context = {
        "question": question,
        "topic": topic,
        "finding": finding,
        "statement": statement,
    }
    return df.select(
        *(lit(text).cast("string").alias(name) for name, text in context.items()), "*"
    )


def _describe(finding: Row | None) -> str:
    if finding is None:
        return "No comparison has a finding on this."
    return f"{finding.table_pair}: {finding.check_name} is {finding.metric_value:,.15g}. {finding.impact}".rstrip()


def _get_finding_column(finding: Row) -> str:
    return finding.check_name.removeprefix(FIELD_CHECKS.prefix).removeprefix(
        AMOUNT_CHECKS.prefix
    )


def _words(text: str) -> set[str]:
    return set(re.findall(r"\w+", text.lower()))
