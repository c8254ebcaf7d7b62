"""Schema definitions for the event tables and the star schema.

Warehouse tables and columns have Spanish names; the README has a glossary.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
UNITS = DecimalType(18, 0)
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def make_struct(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def texts(names: str) -> dict[str, DataType]:
    """Build string fields for `make_struct` from whitespace-separated names."""
    return dict.fromkeys(names.split(), STRING)


def iter_leaf_fields(struct: StructType) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Yield the path and data type of every non-struct field, depth first."""
    for field in struct:
        if isinstance(field.dataType, StructType):
            for path, data_type in iter_leaf_fields(field.dataType):
                yield (field.name, *path), data_type
        else:
            yield (field.name,), field.dataType


# The nested daily export of the web-analytics service.

EVENT_KEY = ["user_pseudo_id", "event_timestamp", "event_name"]

PARAM_VALUE = make_struct(
    string_value=STRING, int_value=LONG, float_value=DOUBLE, double_value=DOUBLE
)
PARAM = make_struct(key=STRING, value=PARAM_VALUE)

ITEM = make_struct(**texts("""
        item_id item_name item_brand item_variant
        item_category item_category2 item_category3 item_category4 item_category5
        price_in_usd price quantity item_revenue_in_usd item_revenue item_refund_in_usd item_refund
        coupon affiliation location_id item_list_id item_list_name item_list_index
        promotion_id promotion_name creative_name creative_slot
        """))

EVENT_OBJECTS = make_struct(
    user_ltv=make_struct(revenue=DOUBLE, currency=STRING),
    device=make_struct(
        **texts("""
            category mobile_brand_name mobile_model_name mobile_marketing_name mobile_os_hardware_model
            operating_system operating_system_version vendor_id advertising_id language
            is_limited_ad_tracking
            """),
        time_zone_offset_seconds=LONG,
        web_info=make_struct(browser=STRING, browser_version=STRING),
    ),
    geo=make_struct(**texts("continent sub_continent country region city metro")),
    ecommerce=make_struct(
        total_item_quantity=LONG,
        purchase_revenue_in_usd=DOUBLE,
        purchase_revenue=DOUBLE,
        refund_value_in_usd=DOUBLE,
        refund_value=DOUBLE,
        shipping_value_in_usd=DOUBLE,
        shipping_value=DOUBLE,
        tax_value_in_usd=DOUBLE,
        tax_value=DOUBLE,
        unique_items=LONG,
        transaction_id=STRING,
    ),
)

_EVENT_LEADING_FIELDS = {
    "event_date": STRING,
    "event_timestamp": LONG,
    "event_name": STRING,
    "user_pseudo_id": STRING,
}
_EVENT_TRAILING_FIELDS = {
    "user_first_touch_timestamp": LONG,
    "platform": STRING,
    "stream_id": LONG,
    "event_bundle_sequence_id": LONG,
}

RAW_EVENT = make_struct(
    **_EVENT_LEADING_FIELDS,
    event_params=ArrayType(PARAM),
    **{field.name: field.dataType for field in EVENT_OBJECTS},
    items=ArrayType(ITEM),
    **_EVENT_TRAILING_FIELDS,
)

EVENT_LINE = make_struct(
    line_id=LONG, file_name=STRING, received_at=TIMESTAMP, payload=STRING
)

# The event parameters that have a column in the standard flat table, in column order.
PARAM_KEYS = tuple("""
    session_engaged ga_session_number page_location ga_session_id engaged_session_event page_title
    page_referrer clean_event engagement_time_msec term all_data medium source campaign debug_mode
    transaction_id value payment_type currency tax gclid coupon promotion_name gclsrc shipping_tier dcclid
    """.split())

FLAT_EVENT = make_struct(
    **_EVENT_LEADING_FIELDS,
    items=STRING,
    **_EVENT_TRAILING_FIELDS,
    **dict.fromkeys(PARAM_KEYS, STRING),
    **{
        "_".join(path): data_type for path, data_type in iter_leaf_fields(EVENT_OBJECTS)
    },
)

# The star schema. The first column of every table is its primary key.

DEVICE_PROFILE = (
    "tipo sistema_operativo navegador canal canal_nombre brand model idioma".split()
)
GEOGRAPHY = ["ciudad", "provincia", "pais", "region"]

DIMENSIONS = {
    "dim_fecha": make_struct(
        id=LONG,
        fecha=DATE,
        dia=INT,
        mes=INT,
        anio=INT,
        dia_mes=INT,
        dia_semana=INT,
        semana_anio=INT,
        mes_numero=INT,
        numero_cuatrimestre=INT,
        fin_de_semana=BOOLEAN,
    ),
    "dim_usuario": make_struct(
        id=LONG,
        **texts(
            "nombre tipo categoria direccion ciudad provincia pais region user_key"
        ),
    ),
    "dim_dispositivo": make_struct(
        id=LONG, nombre=STRING, **dict.fromkeys(DEVICE_PROFILE, STRING)
    ),
    "dim_categoria": make_struct(id=LONG, nombre=STRING, descripcion=STRING),
    "dim_producto": make_struct(
        id=LONG,
        categoria_id=LONG,
        nombre=STRING,
        precio=MONEY,
        descripcion=STRING,
        producto_activo_desde=TIMESTAMP,
        producto_activo_hasta=TIMESTAMP,
        sku=STRING,
        is_current=BOOLEAN,
        flag_cambio_precio=BOOLEAN,
    ),
    "dim_pagina": make_struct(
        id=LONG,
        nombre=STRING,
        url=STRING,
        tipo=STRING,
        seccion_id=LONG,
        seccion_nombre=STRING,
    ),
}

FACTS = {
    "fact_ventas": make_struct(
        venta_id=LONG,
        dispositivo_id=LONG,
        fecha_id=LONG,
        producto_id=LONG,
        usuario_id=LONG,
        orden_id=STRING,
        cantidad=UNITS,
        monto=MONEY,
        transaccion_exitosa=BOOLEAN,
        descuento=MONEY,
    ),
    "fact_eventos": make_struct(
        evento_id=LONG,
        venta_id=LONG,
        dispositivo_id=LONG,
        fecha_id=LONG,
        pagina_id=LONG,
        producto_id=LONG,
        usuario_id=LONG,
        tipo=STRING,
        cantidad=UNITS,
    ),
}

STAR_SCHEMA = DIMENSIONS | FACTS


def primary_key(table: str) -> str:
    """Return the primary key column name of a star-schema table."""
    return STAR_SCHEMA[table].names[0]
