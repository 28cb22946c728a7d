"""Named SQL functions, so that SQL text and ``F.call_function`` can use the conversions."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Body of the duration conversion in SQL; null for text that cannot be read.
DURATION_SECONDS_BODY = r"""
CASE
  WHEN d IS NULL OR NOT contains(d, ':') THEN CAST(0 AS BIGINT)
  WHEN try_element_at(split(d, ':', -1), 1) RLIKE r'\A[+-]?[0-9]+\z'
   AND try_element_at(split(d, ':', -1), 2) RLIKE r'\A[+-]?[0-9]+\z'
  THEN try_add(try_multiply(try_cast(try_element_at(split(d, ':', -1), 1) AS BIGINT), CAST(3600 AS BIGINT)),
               try_multiply(try_cast(try_element_at(split(d, ':', -1), 2) AS BIGINT), CAST(60 AS BIGINT)))
END
"""

_FUNCTIONS = {
    "duration_seconds": DURATION_SECONDS_BODY,
    "duration_seconds_or_zero": f"coalesce({DURATION_SECONDS_BODY}, CAST(0 AS BIGINT))",
    "duration_seconds_strict": (
        f"coalesce({DURATION_SECONDS_BODY}, "
        "CAST(raise_error(concat('unreadable duration: ', to_json(array(d)))) AS BIGINT))"
    ),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Register the duration conversions as temporary SQL functions of the session.

    They are SQL functions, not Python ones, so Spark inlines them into the plan and no
    Python worker is involved.
    """
    for name, body in _FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(d STRING) RETURNS BIGINT RETURN {body}"
        )
    return list(_FUNCTIONS)
