"""Input line formats, parsed and validated with column expressions.

Files have no header or quoting. Numbers must be finite decimals with an optional sign,
decimal point and exponent. Trailing separators are ignored.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    raise_error,
    try_element_at,
    when,
)

from tallywick.arguments import require_at_least
from tallywick.functions.numeric import is_finite
from tallywick.functions.text import split_fields
from tallywick.functions.vectors import is_valid_vector
from tallywick.plans.evaluation import with_columns_no_pushdown
from tallywick.sources.line_counts import LineCounter

# Casts also accept 'NaN', '4d', hexadecimals and tabs. Restricted to these characters, they
# accept only decimal numbers, with or without surrounding spaces.
_NON_NUMERIC_CHARACTER = r"[^0-9eE+\-. ]"
_INTEGER = r"\A[+-]?[0-9]+\z"
_EPOCH_SECONDS = r"\A[0-9]{1,18}\z"


@dataclass(frozen=True)
class LineFormat:
    """Parsing and validation rules for a delimited line.

    ``checks`` takes the field count and maps each error type to a condition valid lines must meet.
    """

    name: str
    separator: str
    columns: Callable[[Column], dict[str, Column]]
    checks: Callable[[Column], dict[str, Column]]

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse ``line``, adding typed columns, ``fault`` (the first error) and ``well_formed``."""
        split_df = with_columns_no_pushdown(
            lines, {"_fields": split_fields(col("line"), self.separator)}
        )
        typed_df = with_columns_no_pushdown(split_df, self.columns(col("_fields")))
        error = when(col("line") == "", "empty")
        for name, condition in self.checks(array_size("_fields")).items():
            error = error.when(~condition.eqNullSafe(True), name)
        validated_df = typed_df.withColumn("fault", error).drop("_fields")
        return validated_df.withColumn("well_formed", isnull("fault"))

    def records(
        self, lines: DataFrame, strict: bool = False, counter: LineCounter | None = None
    ) -> DataFrame:
        """Replace ``line`` with its typed columns.

        Malformed lines are skipped, or fail the job if ``strict`` is set. An optional ``counter``
        records how many there were.
        """
        parsed = counter.watch(self.parse(lines)) if counter else self.parse(lines)
        return self.well_formed(parsed, strict).drop("line", "fault", "well_formed")

    def well_formed(self, parsed: DataFrame, strict: bool) -> DataFrame:
        """Return the valid rows from :meth:`parse`. If ``strict``, malformed rows fail the job."""
        is_valid = col("well_formed")
        if strict:
            error_message = concat(lit(f"malformed {self.name} line: "), "line")
            is_valid = when(is_valid, True).otherwise(raise_error(error_message))
        return parsed.filter(is_valid)

    def malformed(self, lines: DataFrame) -> DataFrame:
        """Return the rows that :meth:`records` rejects, unchanged."""
        return self.parse(lines).filter(~col("well_formed")).select(*lines.columns)


def review_format(with_time: bool = False) -> LineFormat:
    """``product,user,rating[,time[,...]]``. Ids are taken verbatim; a bad time is null."""

    def parse_fields(fields: Column) -> dict[str, Column]:
        product, user, rating, time = (get(fields, i) for i in range(4))
        typed_columns = {
            "product_id": product,
            "user_id": user,
            "rating": when(
                ~rating.rlike(_NON_NUMERIC_CHARACTER), rating.try_cast("double")
            ),
        }
        if with_time:
            typed_columns["review_time"] = when(
                time.rlike(_EPOCH_SECONDS), time.try_cast("long")
            )
        return typed_columns

    def build_checks(n_fields: Column) -> dict[str, Column]:
        return {"wrong_field_count": n_fields >= 3, "bad_number": is_finite("rating")}

    return LineFormat("review", ",", parse_fields, build_checks)


def labeled_point_format(
    dimension: int | None, n_labels: int | None = None
) -> LineFormat:
    """Return the format for ``x1,...,xd,label`` lines with a 32-bit integer label.

    If ``n_labels`` is given, labels must be in ``[0, n_labels)``. If ``dimension`` is ``None``,
    any dimension is accepted.
    """

    def parse_fields(fields: Column) -> dict[str, Column]:
        label = try_element_at(fields, lit(-1))
        return {
            "features": _parse_coordinates(_drop_last_field(fields)),
            "cluster_no": when(label.rlike(_INTEGER), label.try_cast("int")),
        }

    def build_checks(n_fields: Column) -> dict[str, Column]:
        label = col("cluster_no")
        is_valid_label = (
            label.between(0, n_labels - 1) if n_labels else isnotnull(label)
        )
        return _point_checks(n_fields - 1, dimension) | {"bad_label": is_valid_label}

    return LineFormat("labeled point", ",", parse_fields, build_checks)


def point_format(dimension: int | None, drop_last: bool = False) -> LineFormat:
    """Return the format for ``x1 x2 ... xd`` lines, plus an ignored last field if ``drop_last``."""

    def parse_fields(fields: Column) -> dict[str, Column]:
        return {
            "features": _parse_coordinates(
                _drop_last_field(fields) if drop_last else fields
            )
        }

    def build_checks(n_fields: Column) -> dict[str, Column]:
        return _point_checks(n_fields - int(drop_last), dimension)

    return LineFormat("point", " ", parse_fields, build_checks)


def _drop_last_field(fields: Column) -> Column:
    return F.slice(fields, 1, greatest(array_size(fields) - 1, lit(0)))


def _parse_coordinates(fields: Column) -> Column:
    is_decimal = ~concat_ws("", fields).rlike(_NON_NUMERIC_CHARACTER)
    return when(is_decimal, fields.try_cast("array<double>"))


def _point_checks(n_coordinates: Column, dimension: int | None) -> dict[str, Column]:
    if dimension is not None:
        require_at_least(1, dimension=dimension)
    expected_dimension = dimension or array_size("features")
    return {
        "wrong_field_count": n_coordinates == (dimension or n_coordinates),
        "bad_number": is_valid_vector("features", expected_dimension),
    }
