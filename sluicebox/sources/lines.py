"""Formats for parsing and validating raw text lines in any DataFrame with a ``line`` column."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    nullif,
    raise_error,
    regexp_extract_all,
    replace,
    substring,
    substring_index,
    when,
)

from sluicebox.functions.numbers import DECIMAL_PATTERN, finite_double, parse_decimal
from sluicebox.sources import tables

# Maps survey file headers to table column names.
SURVEY_HEADER_TO_COLUMN = {
    "Respondent": "respondent",
    "Country": "country",
    "Employment": "employment",
    "Salary": "salary",
    "SalaryType": "salary_type",
    "Remarks": "remarks",
}
SURVEY_HEADER = ",".join(SURVEY_HEADER_TO_COLUMN)
RATING_HEADER = "user_id,business_id,stars"

# Spark's CSV parser repairs malformed quoting, so fields are validated with a regex instead.
CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'

Fields = dict[str, Column]


@dataclass(frozen=True)
class LineFormat:
    """Validation and parsing rules for a line-based text format.

    A data line is valid if it matches ``pattern`` and its ``required`` field, if any, is not null.
    ``fields`` parses a matching line into typed columns.
    """

    schema: str
    pattern: str
    fields: Callable[[Column], Fields]
    header: str | None = None
    required: str | None = None

    def _is_header(self) -> Column:
        return col("line") == self.header if self.header else lit(False)

    def _is_ok(self) -> Column:
        is_match = col("line").rlike(rf"\A{self.pattern}\z") & ~self._is_header()
        return (
            is_match & self.fields(col("line"))[self.required].isNotNull()
            if self.required
            else is_match
        )

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Add ``status`` (``ok``, ``header`` or ``bad``) and parsed fields (null unless ``ok``)."""
        status = (
            when(self._is_ok(), "ok").when(self._is_header(), "header").otherwise("bad")
        )
        fields = self.fields(when(col("status") == "ok", col("line")))
        return lines_df.withColumn("status", status).withColumns(fields)

    def valid_rows(self, lines_df: DataFrame, strict: bool = False) -> DataFrame:
        """Return the valid rows, replacing ``line`` with its parsed fields.

        If ``strict``, a malformed line fails the job.
        """
        condition = self._is_ok()
        if strict:
            parse_error = raise_error(concat(lit("malformed line: "), "line"))
            condition = (
                when(condition, True)
                .when(self._is_header(), False)
                .otherwise(parse_error)
            )
        return (
            lines_df.filter(condition)
            .withColumns(self.fields(col("line")))
            .drop("line")
        )

    def without_headers(self, lines_df: DataFrame) -> DataFrame:
        """Filter out header lines, leaving the other rows unchanged."""
        return lines_df.filter(~self._is_header())

    def bad_lines(self, lines_df: DataFrame) -> DataFrame:
        """Return the malformed lines (neither valid nor a header), unchanged."""
        return lines_df.filter(~(self._is_ok() | self._is_header()))


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))


def _parse_survey_response(line: Column) -> Fields:
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({CSV_FIELD}),"))
    fields = {
        name: _unquote_field(get(raw_fields, i))
        for i, name in enumerate(SURVEY_HEADER_TO_COLUMN.values())
    }
    return {**fields, "respondent": fields["respondent"].try_cast("long")}


def _parse_rating(line: Column, to_stars: Callable[[Column], Column]) -> Fields:
    return {
        "user_id": substring_index(line, ",", 1),
        "business_id": substring_index(substring_index(line, ",", 2), ",", -1),
        "stars": to_stars(substring_index(line, ",", -1)),
    }


def _parse_basket_pair(line: Column) -> Fields:
    return {
        "review": substring_index(line, ",", 1),
        "word": substring_index(line, ",", -1),
    }


# Six CSV fields, starting with a numeric respondent ID. Empty fields become null.
SURVEY_LINE_FORMAT = LineFormat(
    tables.SURVEY,
    rf'(?:[0-9]{{1,18}}|"[0-9]{{1,18}}")(?:,{CSV_FIELD}){{5}}',
    _parse_survey_response,
    header=SURVEY_HEADER,
)
# Unquoted user_id, business_id and stars fields.
RATING_LINE_FORMAT = LineFormat(
    tables.RATINGS,
    f"[^,]++,[^,]++,{DECIMAL_PATTERN}",
    partial(_parse_rating, to_stars=finite_double),
    header=RATING_HEADER,
    required="stars",
)
# Rating lines parsed as prediction requests, so stars may be missing or invalid.
REQUEST_LINE_FORMAT = LineFormat(
    tables.RATINGS,
    "[^,]++,[^,]++,[^,]*+",
    partial(_parse_rating, to_stars=parse_decimal),
    header=RATING_HEADER,
)
# Unquoted review and word fields, without a header.
BASKET_LINE_FORMAT = LineFormat(
    tables.BASKET_PAIRS, "[^,]++,[^,]++", _parse_basket_pair
)

LINE_FORMATS = {
    "survey": SURVEY_LINE_FORMAT,
    "ratings": RATING_LINE_FORMAT,
    "baskets": BASKET_LINE_FORMAT,
}
