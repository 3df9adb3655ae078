"""Model registry: model definitions, their dependencies and their build order."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import DataFrame

from forecourt.models import dimensions, sales, service, staging

_LAYERS = {
    "stg": "staging",
    "int": "intermediate",
    "dim": "marts",
    "fct": "marts",
    "mart": "marts",
}


@dataclass(frozen=True)
class Model:
    """A model definition. The name prefix determines its layer.

    `build` is called with the tables in `inputs`, then the id column of each dimension in `ids_of` (for a raw table,
    the ids retained by staging), and with `as_of` if the model is `dated`. `vouched_by` lists models whose logic is
    applied inline to avoid a join. They still count as dependencies: a failed check on any of them blocks this model.
    """

    name: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    ids_of: tuple[str, ...] = ()
    vouched_by: tuple[str, ...] = ()
    dated: bool = False

    @property
    def layer(self) -> str:
        return _LAYERS[self.name.partition("_")[0]]

    @property
    def is_stored(self) -> bool:
        return self.layer == "marts"

    @property
    def parents(self) -> tuple[str, ...]:
        return self.inputs + self.ids_of + self.vouched_by


# Build order. Models depend only on earlier stages, so those within a stage can be built in parallel.
STAGES = (
    (
        Model("stg_dealerships", staging.stg_dealerships, ("raw_dealerships",)),
        Model("stg_salespeople", staging.stg_salespeople, ("raw_salespeople",)),
        Model("stg_technicians", staging.stg_technicians, ("raw_technicians",)),
        Model(
            "stg_customers",
            staging.stg_customers,
            ("raw_customers",),
            ids_of=("raw_customers",),
            dated=True,
        ),
        Model("stg_leads", staging.stg_leads, ("raw_leads",)),
        Model(
            "stg_vehicles",
            staging.stg_vehicles,
            ("raw_vehicles",),
            ids_of=("raw_vehicles",),
        ),
        Model(
            "stg_sales_transactions",
            staging.stg_sales_transactions,
            ("raw_sales_transactions",),
        ),
        Model("stg_parts", staging.stg_parts, ("raw_parts",)),
        Model(
            "stg_service_orders", staging.stg_service_orders, ("raw_service_orders",)
        ),
        Model(
            "stg_service_line_items",
            staging.stg_service_line_items,
            ("raw_service_line_items",),
        ),
        Model("stg_payments", staging.stg_payments, ("raw_payments",)),
    ),
    (
        Model(
            "int_customer_dedup",
            dimensions.int_customer_dedup,
            ("stg_customers", "raw_customers"),
        ),
        Model(
            "int_service_order_totals",
            service.int_service_order_totals,
            ("stg_service_orders", "stg_service_line_items"),
        ),
        Model(
            "int_vehicle_sale_status",
            dimensions.int_vehicle_sale_status,
            ("stg_vehicles", "stg_sales_transactions"),
        ),
        Model("dim_dealerships", dimensions.as_staged, ("stg_dealerships",)),
        Model("dim_salespeople", dimensions.as_staged, ("stg_salespeople",)),
        Model("dim_technicians", dimensions.as_staged, ("stg_technicians",)),
        Model("dim_parts", dimensions.dim_parts, ("stg_parts",)),
    ),
    (
        Model(
            "dim_customers",
            dimensions.dim_customers,
            ("stg_customers", "raw_customers"),
            vouched_by=("int_customer_dedup",),
        ),
        Model(
            "dim_vehicles",
            dimensions.dim_vehicles,
            ("stg_vehicles", "stg_sales_transactions", "raw_vehicles"),
            vouched_by=("int_vehicle_sale_status",),
        ),
        Model(
            "fct_service_line_items",
            service.fct_service_line_items,
            ("stg_service_line_items", "stg_service_orders"),
            ids_of=("dim_technicians", "dim_parts"),
        ),
    ),
    (
        Model(
            "fct_sales_transactions",
            sales.fct_sales_transactions,
            ("stg_sales_transactions",),
            ids_of=("dim_customers", "dim_vehicles"),
        ),
        Model(
            "fct_service_orders",
            service.fct_service_orders,
            ("stg_service_orders", "stg_service_line_items"),
            ids_of=("dim_technicians",),
            vouched_by=("fct_service_line_items",),
        ),
    ),
    (
        Model(
            "mart_sales_performance",
            sales.mart_sales_performance,
            ("fct_sales_transactions",),
        ),
        Model(
            "mart_service_revenue",
            service.mart_service_revenue,
            ("fct_service_orders",),
        ),
    ),
)

MODELS = {model.name: model for stage in STAGES for model in stage}
MARTS = tuple(name for name, model in MODELS.items() if model.is_stored)

# Mart variants that omit rarely used columns requiring an extra join: customer and vehicle duplicate flags, sale
# trade-ins and line item parts. Spark cannot eliminate those joins itself because it has no unique key constraints.
LEAN_MODELS = {
    model.name: model
    for model in (
        Model("dim_customers", dimensions.described_customers, ("stg_customers",)),
        Model(
            "dim_vehicles",
            dimensions.corrected_vehicles,
            ("stg_vehicles", "stg_sales_transactions"),
        ),
        replace(MODELS["fct_sales_transactions"], build=sales.standing_sales),
        replace(
            MODELS["fct_service_line_items"],
            build=service.standing_lines,
            ids_of=("dim_technicians",),
        ),
    )
}


@cache
def upstream(name: str) -> frozenset[str]:
    """Return every model and raw table that `name` depends on, directly or transitively."""
    parents = MODELS[name].parents if name in MODELS else ()
    return frozenset(parents).union(*map(upstream, parents))
