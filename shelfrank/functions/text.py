"""Numeric string validation and parsing that behave the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's cast, which also accepts 'NaN', 'Infinity', '4f' and hexadecimal.
_DECIMAL = r"^\s*+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\s*+\z"
_PLAIN_DECIMAL = r"^\s*+[+-]?[0-9]++\.?[0-9]*+\s*+\z"
_EPOCH_SECONDS = r"^[0-9]{1,10}\z"


def is_decimal(col_name: str) -> Column:
    """Check whether the string is a decimal number; sign, fraction, exponent and padding are allowed."""
    return F.expr(f"{col_name} RLIKE r'{_DECIMAL}'")


def is_epoch_seconds(col_name: str) -> Column:
    """Check whether the string is one to ten digits, which rules out dates, words and epoch milliseconds."""
    return F.expr(f"{col_name} RLIKE r'{_EPOCH_SECONDS}'")


def is_not_blank(col_name: str) -> Column:
    """Check whether the string contains a non-whitespace character."""
    return F.expr(rf"{col_name} RLIKE r'(?U)\S'")


def truncate_to_integer(col_name: str, integer_type: str = "bigint") -> Column:
    """Truncate a decimal string toward zero; return null if it is non-numeric or overflows ``integer_type``.

    The result is never converted through a double, which would lose precision beyond 2^53. The double
    cast only guards the decimal cast against extreme exponents.
    """
    return F.expr(f"""
        try_cast(CASE
            WHEN {col_name} RLIKE r'{_PLAIN_DECIMAL}'
                THEN try_cast(substring_index({col_name}, '.', 1) AS bigint)
            WHEN NOT {col_name} RLIKE r'{_DECIMAL}' THEN NULL
            WHEN abs(try_cast({col_name} AS double)) < 1 THEN 0
            WHEN abs(try_cast({col_name} AS double)) < 1e19
                THEN try_cast(try_cast({col_name} AS decimal(38, 19)) AS bigint)
        END AS {integer_type})
    """)
