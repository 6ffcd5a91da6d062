"""Entity definitions that drive ingestion, validation and loading for the three source feeds."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from ordermill import schemas
from ordermill.functions.parsing import parse_date, parse_integer, parse_money
from ordermill.functions.text import clean_code, clean_text
from ordermill.schemas import TableSpec


@dataclass(frozen=True)
class Field:
    """Parsing and validation rules for one field of a feed.

    A row is rejected if a ``required`` field parses to null or a value is below ``minimum``.
    """

    parse: Callable[[Column], Column]
    minimum: int | None = None
    required: bool = True


@dataclass(frozen=True, eq=False)
class Entity:
    """A source feed and its tables. ``fields`` are in file order, with the natural key first."""

    name: str
    fields: Mapping[str, Field]
    reject_reason: str
    raw: TableSpec
    staging: TableSpec
    core: TableSpec
    surrogate_key: str | None = None

    @property
    def folder(self) -> str:
        return self.name.lower()

    @property
    def key(self) -> str:
        return next(iter(self.fields))

    @property
    def attributes(self) -> list[str]:
        return list(self.fields)[1:]

    @property
    def is_dimension(self) -> bool:
        return self.surrogate_key is not None

    @property
    def source_table(self) -> str:
        """The source table name recorded for this feed's rows in the reject table."""
        return self.raw.name.upper()

    @property
    def staging_layer(self) -> str:
        """The layer name recorded for this feed's staging load in the run log."""
        return f"{self.name}_STAGING"

    @cached_property
    def parsed_fields(self) -> Column:
        """A struct of all raw fields parsed to their types, null where missing or unparseable."""
        return struct(
            *[field.parse(col(name)).alias(name) for name, field in self.fields.items()]
        )


CUSTOMERS = Entity(
    name="CUSTOMERS",
    fields={
        "customer_id": Field(parse_integer),
        "customer_name": Field(clean_text),
        "region": Field(clean_code),
    },
    reject_reason="INVALID CUSTOMER DATA",
    raw=schemas.CUSTOMERS_RAW,
    staging=schemas.CUSTOMERS_STG,
    core=schemas.DIM_CUSTOMER,
    surrogate_key="customer_key",
)
PRODUCTS = Entity(
    name="PRODUCTS",
    fields={
        "product_id": Field(parse_integer),
        "product_name": Field(clean_text),
        "category": Field(clean_text),
    },
    reject_reason="INVALID PRODUCT DATA",
    raw=schemas.PRODUCTS_RAW,
    staging=schemas.PRODUCTS_STG,
    core=schemas.DIM_PRODUCT,
    surrogate_key="product_key",
)
ORDERS = Entity(
    name="ORDERS",
    fields={
        "order_id": Field(parse_integer),
        "customer_id": Field(parse_integer),
        "product_id": Field(parse_integer),
        "order_date": Field(parse_date),
        "quantity": Field(parse_integer, minimum=1, required=False),
        "sales_amount": Field(parse_money, minimum=0),
    },
    reject_reason="INVALID ORDER DATA",
    raw=schemas.ORDERS_RAW,
    staging=schemas.ORDERS_STG,
    core=schemas.FACT_ORDER,
)

DIMENSIONS = (CUSTOMERS, PRODUCTS)
ENTITIES = (CUSTOMERS, PRODUCTS, ORDERS)


def union_per_entity(
    build_df: Callable[[Entity], DataFrame], entities: Iterable[Entity] = ENTITIES
) -> DataFrame:
    """Union the results of ``build_df`` for each entity, prepending an ``entity`` name column."""
    dfs = [
        build_df(entity).select(lit(entity.name).alias("entity"), "*")
        for entity in entities
    ]
    return reduce(DataFrame.unionByName, dfs)
