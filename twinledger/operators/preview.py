"""Run an analyst's read-only SQL statement and return its first rows."""

from __future__ import annotations

import re
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id

MAX_PREVIEW_ROWS = 50
_EXPLAIN_PATTERN = re.compile(
    r"explain\b(?:\s+(?:extended|formatted|codegen|cost)\b)?", re.IGNORECASE
)
_METADATA_COMMAND_PATTERN = re.compile(r"Show|Describe")
# Matches the parsed plan JSON of a query that runs an external program or calls a Java method.
_CODE_EXECUTION_PATTERN = re.compile(
    r'\.ScriptTransformation"|"nameParts":"[^"]*\b(?:try_)?(?:reflect|java_method)]',
    re.IGNORECASE,
)


class _NotReadOnlyError(ValueError):
    """Raised when a statement parses but could have side effects."""


@dataclass(frozen=True)
class Preview:
    """The result of a SQL preview: `rows` on success, or an `error` message on failure."""

    rows: DataFrame | None = None
    error: str | None = None


def preview_sql(
    spark: SparkSession, statement: str, max_rows: int = MAX_PREVIEW_ROWS
) -> Preview:
    """Return the first rows in query order, with a leading 1-based `place` column and a trailing `truncated` flag.

    Allows only queries, SHOW, DESCRIBE, and EXPLAIN of those. This guards against mistakes; it is not access control.
    """
    try:
        result_df = spark.sql(
            _ensure_read_only(spark, statement.strip().rstrip("; \t\n"))
        )
        renamed_df = result_df.toDF(
            *(f"column_{index}" for index in range(len(result_df.columns)))
        )
        arrow_table = renamed_df.limit(max_rows + 1).toArrow()
    except (ParseException, _NotReadOnlyError) as error:
        return Preview(
            error=f"Refused: not a single read-only query. {_first_line(error)}"
        )
    except (PySparkException, Py4JJavaError) as error:
        return Preview(error=f"Query failed: {_first_line(error)}")
    limited_df = spark.createDataFrame(
        arrow_table.slice(0, max_rows), renamed_df.schema
    ).coalesce(1)
    row_number = (monotonically_increasing_id() + 1).cast("int")
    preview_df = limited_df.select(
        row_number, "*", lit(arrow_table.num_rows > max_rows)
    )
    return Preview(preview_df.toDF("place", *result_df.columns, "truncated"))


def _ensure_read_only(spark: SparkSession, statement: str) -> str:
    """Return the statement in a form that cannot write. Only parses it, because analysis already executes some writes."""
    if explain_match := _EXPLAIN_PATTERN.match(statement):
        return f"{explain_match[0]} {_ensure_read_only(spark, statement[explain_match.end() :].strip())}"
    parse_plan = spark._jsparkSession.sessionState().sqlParser().parsePlan
    plan = parse_plan(statement)
    if not _METADATA_COMMAND_PATTERN.match(plan.nodeName()):
        # Spark's grammar only allows a query inside parentheses, so anything else fails to parse.
        statement = f"({statement}\n)"
        plan = parse_plan(statement)
    if _CODE_EXECUTION_PATTERN.search(plan.toJSON()):
        raise _NotReadOnlyError("It runs a program or a Java method.")
    return statement


def _first_line(error: Exception) -> str:
    return str(error).strip().partition("\n")[0]
