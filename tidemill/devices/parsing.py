"""Parse device lines into typed readings. Each line contains a device, type, signal and year-month-day date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILE_SEPARATOR = "\t"
SOCKET_SEPARATOR = " "
READING_COLUMNS = ["device", "device_type", "signal", "reading_date"]

DECIMAL_PATTERN = r"\A *+[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"
DATE_PATTERN = r"\A(19[0-9]{2}|2[0-9]{3})-[0-9]{1,2}-[0-9]{1,2}\z"


def _parse_finite_number(text: Column) -> Column:
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def _parse_date(text: Column, roll_over: bool) -> Column:
    year, month, day = (F.get(F.split(text, "-"), i).try_cast("int") for i in range(3))
    if roll_over:
        date = F.date_add(
            F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1), day - 1
        )
    else:
        date = text.try_cast("date")
    return F.when(text.rlike(DATE_PATTERN), date)


def parse_lines(lines: DataFrame, separator: str, roll_over: bool = True) -> DataFrame:
    """Add the parsed reading columns and a rejection ``reason``, which is null for valid lines.

    Fields after the fourth are ignored. With ``roll_over``, dates are parsed leniently: 30 February rolls
    over into March and month 13 into the next January. Otherwise, such dates are rejected.
    """
    # Exploding a one-element array prevents downstream filters from re-evaluating the split for every field.
    with_fields = lines.withColumn(
        "_fields", F.explode(F.array(F.split("line_text", separator, 5)))
    )
    device, device_type, signal, date = (F.get("_fields", i) for i in range(4))
    parsed = with_fields.withColumns(
        dict(
            zip(
                READING_COLUMNS,
                [
                    device,
                    device_type,
                    _parse_finite_number(signal),
                    _parse_date(date, roll_over),
                ],
            )
        )
    )
    reason = (
        F.when(date.isNull(), "too_few_fields")
        .when(F.col("signal").isNull(), "bad_signal")
        .when(F.col("reading_date").isNull(), "bad_date")
    )
    return parsed.withColumn("reason", reason).drop("_fields")


def parse_readings(
    lines: DataFrame, separator: str, roll_over: bool = True
) -> DataFrame:
    """Return valid lines as typed readings, preserving input columns other than ``line_text``."""
    return (
        parse_lines(lines, separator, roll_over)
        .filter(F.col("reason").isNull())
        .drop("reason", "line_text")
    )


def get_rejected_lines(
    lines: DataFrame, separator: str, roll_over: bool = True
) -> DataFrame:
    """Return invalid lines unchanged, each with its rejection ``reason``."""
    parsed = parse_lines(lines, separator, roll_over)
    return parsed.filter(F.col("reason").isNotNull()).select(*lines.columns, "reason")
