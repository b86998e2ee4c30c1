"""Parsing and validation of point-of-sale messages.

A payload is ``sale_id;calendar_id;product_id;store_id;quantity_sold;unit_price`` with an optional
trailing ``;discount_pct``. Spaces around a field are allowed; signs, tabs and quotes are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    split,
    trim,
    when,
)
from pyspark.sql.types import DecimalType

from tillhouse.functions.money import net_amount
from tillhouse.functions.rules import is_out_of_range
from tillhouse.operators.joins import flag_existing_keys
from tillhouse.sources.readers import TableReader
from tillhouse.sources.schema import Field
from tillhouse.sources.tables import (
    AMOUNT,
    DIM_CALENDAR,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_SALES,
)

PAYLOAD_FIELDS = tuple(
    field for field in FACT_SALES.fields if field.name != "line_amount"
)
DISCOUNT_FIELD = FACT_SALES.field("discount_pct")


def _number_pattern(field: Field) -> str:
    """Return a regex for an unsigned number of ASCII digits that fits the field's column."""
    if isinstance(field.type, DecimalType):
        integer_digits = field.type.precision - field.type.scale
        return rf"[0-9]{{1,{integer_digits}}}(?:\.[0-9]{{1,{field.type.scale}}})?"
    return rf"[0-9]{{1,{field.width}}}"


def _payload_pattern() -> str:
    # Possessive quantifiers prevent backtracking over long runs of spaces.
    required = ";".join(
        f" *+{_number_pattern(field)} *+" for field in PAYLOAD_FIELDS[:-1]
    )
    return rf"\A{required}(?:; *+(?:{_number_pattern(DISCOUNT_FIELD)})? *+)?\z"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``well_formed``, the typed sale columns and ``discount_defaulted`` to each message.

    An omitted discount takes its default, whereas an empty one is null. All sale columns are
    null for a malformed payload.
    """
    parts = when(col("payload").rlike(_payload_pattern()), split("payload", ";"))
    values = {
        field.name: trim(get("parts", position)).try_cast(field.type)
        for position, field in enumerate(PAYLOAD_FIELDS)
    }
    discount_omitted = array_size("parts").eqNullSafe(len(PAYLOAD_FIELDS) - 1)
    default = lit(DISCOUNT_FIELD.default).cast(DISCOUNT_FIELD.type)
    values[DISCOUNT_FIELD.name] = when(discount_omitted, default).otherwise(
        values[DISCOUNT_FIELD.name]
    )
    parsed_cols = {
        "well_formed": isnotnull("parts"),
        **values,
        "discount_defaulted": discount_omitted,
    }
    return messages.withColumn("parts", parts).withColumns(parsed_cols).drop("parts")


def validate_messages(messages: DataFrame, read_table: TableReader) -> DataFrame:
    """Parse messages and add their amount, category, region and rejection ``reason``.

    The reason is null for a valid sale. Otherwise it is the first match among ``malformed``,
    ``bad_value`` (a null or out-of-range discount, or an amount that overflows its type) and
    ``orphan`` (an unknown day, product or store).
    """
    sales = parse_messages(messages).withColumn(
        "line_amount", net_amount().try_cast(AMOUNT)
    )
    dimensions = {
        "known_day": read_table(DIM_CALENDAR).select("calendar_id"),
        "known_product": read_table(DIM_PRODUCT).select("product_id", "category_name"),
        "known_store": read_table(DIM_STORE).select("store_id", "region_name"),
    }
    for flag_col, dimension in dimensions.items():
        sales = flag_existing_keys(sales, dimension, flag_col)
    reason = (
        when(~col("well_formed"), "malformed")
        .when(isnull("line_amount") | is_out_of_range(DISCOUNT_FIELD), "bad_value")
        .when(~least(*dimensions), "orphan")
    )
    return sales.withColumn("reason", reason).drop(*dimensions)
