"""Label rows with a rejection `reason`, mirroring the marts' filter rules. The reason is null for retained rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from forecourt import rules
from forecourt.models.sales import has_price
from forecourt.operators.dedup import assign_canonical_id
from forecourt.operators.integrity import flag_known
from forecourt.operators.skew import join_many_to_one


def classify_entries(
    raw: DataFrame, dedup_key: Sequence[str], id_column: str
) -> DataFrame:
    """Label duplicate customers or vehicles, and add `kept_id`, the id retained by deduplication."""
    with_kept_id = assign_canonical_id(raw, dedup_key, id_column, out="kept_id")
    return with_kept_id.withColumn(
        "reason", when(col("kept_id") != col(id_column), "re_entered")
    )


def classify_sales(
    sales: DataFrame, customers: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Label sales with a rejection reason. For duplicates, `kept_id` identifies the retained transaction."""
    flagged = (
        sales.withColumn("priced", coalesce(has_price(), lit(False)))
        .transform(
            assign_canonical_id,
            [*rules.SALE_DEDUP_KEY, "priced"],
            "transaction_id",
            out="first_id",
        )
        .transform(
            flag_known, customers, "customer_id", "known_customer", sample_from=sales
        )
        .transform(
            flag_known, vehicles, "vehicle_id", "known_vehicle", sample_from=sales
        )
    )
    is_duplicate = col("priced") & (col("first_id") != col("transaction_id"))
    reason = (
        when(~col("priced"), "bad_price")
        .when(is_duplicate, "double_booked")
        .when(~col("known_customer"), "unknown_customer")
        .when(~col("known_vehicle"), "unknown_vehicle")
    )
    return flagged.select(
        *sales.columns,
        when(is_duplicate, col("first_id")).alias("kept_id"),
        reason.alias("reason")
    )


def classify_orders(orders: DataFrame, technicians: DataFrame) -> DataFrame:
    flagged = flag_known(orders, technicians, "technician_id", "known_technician")
    return flagged.select(
        *orders.columns,
        when(~col("known_technician"), "unknown_technician").alias("reason")
    )


def get_order_validity(orders: DataFrame, technicians: DataFrame) -> DataFrame:
    """Return each order id with a flag for whether it is retained in the order fact."""
    return classify_orders(orders, technicians).select(
        "service_order_id", isnull("reason").alias("order_kept")
    )


def classify_lines(lines: DataFrame, order_validity: DataFrame) -> DataFrame:
    """Label lines whose order is unknown or dropped, using the output of `get_order_validity`."""
    joined = join_many_to_one(lines, order_validity, "service_order_id", "left")
    reason = when(isnull("order_kept"), "unknown_order").when(
        ~col("order_kept"), "order_dropped"
    )
    return joined.select(*lines.columns, reason.alias("reason"))
