"""Test ad-hoc SQL previews and natural-language question answering."""

import json

import pytest

from tests.builders import to_new_claims, claim, summary, create_tables, write_tables
from tests.comparing import collect_sorted_rows
from twinledger import Store, Tables, layout
from twinledger.jobs import analyst, briefing, comparison
from twinledger.operators.preview import preview_sql

QUESTIONS = {
    "What is the overall accuracy?": "accuracy",
    "What happened to BENE_RACE_CD?": "changed_values",
    "Explain the 0.90 payment ratio pattern": "payment_ratios",
    "Show the distribution of payments": "payment_sizes",
    "Is inpatient care the largest part?": "services",
    "In which slots were payments changed?": "payment_changes",
    "How large are the reconciliation gaps?": "reconciliation",
    "Which provider lost the most patients?": "providers",
    "Which reimbursement amounts diverge most?": "money",
    "Why are there extra claims?": "phantoms",
    "Who are the fabricated ZZ beneficiaries?": "test_records",
    "How many records are in each system?": "volumes",
    "Does accuracy vary by year?": "years",
    "Are there geographic patterns in some states?": "states",
    "Any trends in chronic conditions?": "conditions",
    "Did the schema change?": "schemas",
    "Which validation checks failed?": "failed_checks",
    "Is the system ready for production?": "readiness",
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("analyst"),
        beneficiary_summary=[summary("A"), summary("B")],
        new_beneficiary_summary=[
            summary("A", bene_county_cd=7),
            summary("B", bene_county_cd=7, bene_race_cd=5),
        ],
        carrier_claims=[claim("A", 1)],
        new_carrier_claims=to_new_claims([claim("A", 1, paid=9.0), claim("ZZ1", 2)]),
    )
    loaded_tables = Tables(spark, data_dir)
    loaded_tables.keep(Store(spark), comparison.comparisons)
    return loaded_tables


@pytest.mark.parametrize(("rows", "truncated"), [(0, False), (50, False), (51, True)])
def test_preview_preserves_order_and_flags_truncation(spark, rows, truncated):
    preview = preview_sql(
        spark,
        f"WITH n AS (SELECT * FROM range({rows})) SELECT id, id FROM n ORDER BY 1 DESC -- last\n;",
    )
    assert collect_sorted_rows(preview.rows) == [
        (row_number, *[rows - row_number] * 2, truncated)
        for row_number in range(1, min(rows, 50) + 1)
    ]


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW carrier_claims",
        "SET spark.sql.ansi.enabled = false",
        "INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT 1",
        "WITH one AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT * FROM one",
        "FROM carrier_claims INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT clm_id",
        "SELECT 1); DROP VIEW carrier_claims; (SELECT 1",
        "BEGIN DROP VIEW carrier_claims; END",
        "EXECUTE IMMEDIATE \"INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT 1 AS x\"",
        "EXPLAIN EXECUTE IMMEDIATE \"INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT 1 AS x\"",
        "/**/ explain/**/cost EXECUTE IMMEDIATE \"INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT 1 AS x\"",
        "SELECT TRANSFORM (clm_id) USING 'touch {target}' FROM carrier_claims",
        "SELECT (SELECT java_method('java.lang.System', 'setProperty', 'made.up', 'value'))",
    ],
)
def test_rejects_statements_with_side_effects(spark, tables, tmp_path, statement):
    result_df = analyst.adhoc_sql_preview(
        spark, tables, statement.format(target=tmp_path / "target")
    )
    assert result_df.first().error.startswith("Refused")
    assert (
        spark.catalog.tableExists("carrier_claims")
        and not (tmp_path / "target").exists()
    )


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT nothing FROM carrier_claims",
        "SELECT 1 / (clm_id - 1) FROM carrier_claims",
    ],
)
def test_failed_query_returns_error_message(spark, tables, statement):
    assert (
        analyst.adhoc_sql_preview(spark, tables, statement)
        .first()
        .error.startswith("Query failed")
    )


def test_allows_explain_describe_and_show_statements(spark, tables):
    assert (
        "Scan"
        in analyst.adhoc_sql_preview(
            spark, tables, "EXPLAIN FORMATTED TABLE carrier_claims"
        )
        .first()
        .plan
    )
    assert (
        analyst.adhoc_sql_preview(spark, tables, "describe beneficiary_summary").count()
        == 33
    )
    assert ("new_carrier_claims",) in collect_sorted_rows(
        analyst.adhoc_sql_preview(spark, tables, "SHOW TABLES"), "tableName"
    )


@pytest.mark.parametrize(("question", "topic"), QUESTIONS.items())
def test_routes_question_to_expected_topic(spark, tables, question, topic):
    answer = analyst.answer_data_question(spark, tables, question).first()
    assert answer.topic == topic and json.loads(answer.answer)


def test_defaults_to_most_mismatched_field_unless_question_names_one(spark, tables):
    default_answer = analyst.answer_data_question(spark, tables).first()
    assert (
        default_answer.finding
        == "beneficiary_summary: field_mismatch_bene_county_cd is 2."
    )
    assert list(json.loads(default_answer.answer).values()) == [
        "bene_county_cd",
        "100",
        "7",
        2,
    ]
    field_answer = analyst.answer_data_question(
        spark, tables, "What happened to BENE_RACE_CD?"
    ).first()
    assert list(json.loads(field_answer.answer).values()) == [
        "bene_race_cd",
        "1",
        "5",
        1,
    ]


def test_selects_top_finding_across_tables_and_supports_amount_fields(spark):
    modified_summary = summary(
        "A", **dict.fromkeys([*layout.COVERAGE_MONTHS, *layout.CONDITION_FLAGS], 1)
    )
    claims = [claim("A", 1), claim("A", 2)]
    tables = create_tables(
        spark,
        beneficiary_summary=[summary("A")],
        new_beneficiary_summary=[modified_summary | {"bene_race_cd": 2}],
        carrier_claims=claims,
        new_carrier_claims=to_new_claims(
            [row | {"hcpcs_cd_1": None, "line_coinsrnc_amt_9": 0.5} for row in claims]
        ),
    )
    tables.keep(Store(spark), comparison.comparisons)
    default_answer = analyst.answer_data_question(spark, tables).first()
    assert default_answer.finding == "carrier_claims: field_mismatch_hcpcs_cd_1 is 2."
    field_answer = analyst.answer_data_question(
        spark, tables, "And LINE_COINSRNC_AMT_9?"
    ).first()
    assert list(json.loads(field_answer.answer).values()) == [
        "line_coinsrnc_amt_9",
        "0.00",
        "0.50",
        2,
    ]


def test_unrelated_question_returns_fallback_answer(spark, tables):
    (answer,) = analyst.answer_data_question(
        spark, tables, "Who won the cup?"
    ).collect()
    assert (answer.topic, answer.finding, answer.statement, answer.answer) == (
        None,
        analyst.FALLBACK_ANSWER,
        None,
        None,
    )


def test_precomputed_answers_are_persisted_and_served_with_runnable_sql(
    spark, tables, tmp_path
):
    answers_df = briefing.stock_answers(spark, tables, tmp_path)
    assert collect_sorted_rows(answers_df, "question_no", "figure", "figure_value") == [
        (1, "benes_with_any_change", 0),
        (2, "claims_with_pmt_changes", 1),
        (2, "total_claims_pmt_divergence", 9),
        *(
            (3, f"{metric}_car", None)
            for metric in (
                "mean_benres",
                "mean_medreimb",
                "mean_pppymt",
                "median_medreimb",
            )
        ),
        (4, "average_impact", 0),
        (4, "total_abs_delta", 0),
        *(
            (5, f"{service}_2008", 0)
            for service in ("carrier", "inpatient", "outpatient")
        ),
        (6, "at_ratio_090", 1),
        (6, "mismatches", 1),
    ]
    question = "what is the line-nch-pmt-amt-1 ISSUE"
    stored_answer_df = analyst.answer_data_question(
        spark, Tables(spark), question, output_dir=tmp_path
    )
    assert stored_answer_df.first().finding.endswith(
        "cut to 90%: at_ratio_090 1, mismatches 1."
    )
    preview_df = analyst.adhoc_sql_preview(
        spark, tables, stored_answer_df.first().statement
    )
    assert collect_sorted_rows(preview_df, "figure", "value") == [
        ("at_ratio_090", 1),
        ("mismatches", 1),
    ]


def test_sql_generator_receives_briefing_and_retries_after_rejected_write(
    spark, tables
):
    briefings = []

    def generate_sql(question, context, errors):
        briefings.append(context.splitlines())
        return (
            "SELECT count(*) AS claims FROM carrier_claims"
            if errors
            else "DROP VIEW carrier_claims"
        )

    assert (
        analyst.answer_data_question(spark, tables, "How many?", generate_sql)
        .first()
        .answer
        == '{"claims":1}'
    )
    assert briefings[0][0].startswith(briefing.NO_RESULTS_MESSAGE)
    assert {
        "headline: comparison_checks is 110.",
        "failed_check: beneficiaries_without_claims is 1. Beneficiaries with a summary who have no claim",
        "beneficiary_summary: field_mismatch_bene_county_cd is 2.",
    } <= set(briefings[0])
    assert briefing.build_briefing_text(Tables(spark)) == briefing.NO_RESULTS_MESSAGE
