"""Parse numbers and months from unvalidated strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, regexp_extract, when

from lanegauge.functions.binding import let

# The registry names its monthly downloads <prefix><yyyyMM><suffix>.
WORKBOOK_PREFIX = "EstadisticasRNDC_"
WORKBOOK_SUFFIX = ".xlsx"

# Spark's casts also accept strings such as "1d" and "NaN", so validate the format first.
_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_UNSIGNED_INT_PATTERN = r"\A[0-9]{1,18}+\z"


def is_unsigned_int(cell: Column) -> Column:
    """Check whether the cell is 1 to 18 digits, the common case that needs no more validation."""
    return (cell == "0") | cell.rlike(_UNSIGNED_INT_PATTERN)


def is_numeric(cell: Column) -> Column:
    """Check whether the cell is a finite decimal, ignoring outer spaces; null for an empty cell."""
    is_finite = F.abs(cell.try_cast("double")) < math.inf
    return cell.rlike(_NUMBER_PATTERN) & is_finite


def to_double(cell: Column) -> Column:
    """Parse the cell as a double; null if it is not numeric."""
    # let() also stops codegen from fusing all of a row's conversions into one generated method,
    # which would be too large for the JVM to compile.
    finite_value = let(
        cell.cast("double"), lambda value: when(F.abs(value) < math.inf, value)
    )
    return when(is_unsigned_int(cell), cell.cast("bigint")).when(
        cell.rlike(_NUMBER_PATTERN), finite_value
    )


def to_bigint(cell: Column) -> Column:
    """Parse the cell as a bigint, truncating toward zero; null if non-numeric or out of range."""
    magnitude = F.abs(cell.cast("double"))
    # Casting via decimal keeps digits that a double would lose, but is unsafe for extreme exponents.
    exact_value = cell.try_cast("decimal(38,19)").try_cast("bigint")
    return when(is_unsigned_int(cell), cell.cast("bigint")).when(
        cell.rlike(_NUMBER_PATTERN),
        when(magnitude < 1, 0).when(magnitude < 1e19, exact_value),
    )


def named_month(file_name: Column) -> Column:
    """Extract yyyyMM from a download's name; null for copies, lock files and unrelated files."""
    pattern = rf"\A\Q{WORKBOOK_PREFIX}\E([0-9]{{6}})\Q{WORKBOOK_SUFFIX}\E\z"
    return nullif(regexp_extract(file_name, pattern, 1), lit(""))


def is_registry_workbook(file_name: Column) -> Column:
    """Check whether the name matches a registry download or a browser's numbered copy of one."""
    return file_name.startswith(WORKBOOK_PREFIX) & file_name.endswith(WORKBOOK_SUFFIX)
