"""Generate a small dataset with a high proportion of edge cases.

All values are synthetic, and the malformed JSON is intentional. Values are sampled from short lists
to produce duplicate keys, tied and boundary timestamps, and overlapping validity periods.
"""

from __future__ import annotations

import datetime
import json
import random
from decimal import Decimal

from starcart.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_WEEK,
)
from starcart.ingest.flatten import KEPT_EVENTS
from starcart.schemas import DEVICE_PROFILE

START = 1_609_286_400_000_000
OFFSETS = [
    day_offset + time_offset
    for day_offset in (
        0,
        MICROS_PER_DAY,
        MICROS_PER_WEEK,
        MICROS_PER_WEEK + MICROS_PER_DAY,
        2 * MICROS_PER_WEEK,
        9 * MICROS_PER_WEEK,
    )
    for time_offset in (
        -1,
        0,
        1,
        30 * MICROS_PER_MINUTE,
        MICROS_PER_HOUR,
        90 * MICROS_PER_MINUTE + 1,
    )
]

USERS = ["hot", "hot", "hot", "1.50", "1.5", "Ana", "ana", "", None]
SKUS = ["A", "A", "A", "B", "C", "a", "Ñ", "", None]
NAMES = [
    "Mug",
    "Mug",
    "mug",
    "Cap",
    "Ñandú",
    'say "hi"\n',
    "\U0001f600",
    "Ａ",
    "",
    None,
]
CATEGORIES = ["Home", "home", "Home ", "(not set)", "", None]
PRICES = [
    "16",
    "16.00",
    "16.005",
    "9.5",
    "9.5",
    "-2.505",
    "0",
    "1e1",
    "",
    "(not set)",
    None,
]
ORDERS = [
    "7",
    "7.0",
    "0.7E1",
    "007",
    " 7",
    "8",
    "9",
    "TEL-1",
    "(not set)",
    "E",
    "",
    " ",
    None,
]
SOURCES = ["search", "search", "Search", "mail", "(direct)", "", None]
URLS = [
    "https://www.shop.example/A/",
    "http://shop.example/a?x=1",
    "HTTPS://shop.example/a",
    "https://shop.example/b/\\old/",
    "https://shop.example/b\\",
    "www.shop.example/c#top.",
    "https://?only=query",
    "",
    None,
]
DAYS = [
    datetime.date(2019, 12, 30) + datetime.timedelta(n)
    for n in (0, 2, 6, 7, 21, 40, 366, 368, 370, 371, 425)
]


def tables(seed: int, size: int = 160) -> dict[str, list[dict]]:
    """Generate rows for all eleven tables, keyed by table name."""
    rng = random.Random(seed)
    raw_events = _with_duplicates(rng, [_random_raw_event(rng) for _ in range(size)])
    payloads = _with_duplicates(rng, [_random_payload(rng) for _ in range(size)])
    return {
        "raw_events": raw_events
        + [event | {"event_bundle_sequence_id": 1} for event in raw_events[:1]],
        "events_flat": _with_duplicates(
            rng, [_random_flat_event(rng) for _ in range(size)]
        ),
        "event_lines": [
            {
                "line_id": line_id,
                "file_name": "delivery.json",
                "received_at": _micros_to_datetime(START),
                "payload": payload,
            }
            for line_id, payload in enumerate(payloads)
        ],
        **_random_warehouse(rng, size),
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10)
    return rng.sample(rows, len(rows))


def _micros_to_datetime(micros):
    return datetime.datetime.fromtimestamp(0, datetime.UTC) + datetime.timedelta(
        microseconds=micros
    )


def _random_item(rng):
    sku = rng.choice([*SKUS, "never priced", "rarely priced"])
    has_price = sku != "never priced" and (
        sku != "rarely priced" or rng.random() < 0.15
    )
    return {
        "item_id": sku,
        "item_name": rng.choice(NAMES),
        "item_brand": rng.choice(["Acme", None]),
        "item_category": rng.choice(CATEGORIES),
        "price": rng.choice(PRICES) if has_price else None,
        "quantity": rng.choice(["1", "2.5", "-1.5", "", None]),
        "item_revenue": rng.choice(["32", "", None]),
    }


def _random_event_objects(rng):
    def biased_choice(default, *alternatives):
        return default if rng.random() < 0.85 else rng.choice([*alternatives, "", None])

    return {
        "user_ltv": {"revenue": rng.choice([1.5, None]), "currency": "USD"},
        "device": {
            "category": biased_choice("desktop", "mobile"),
            "operating_system": biased_choice(
                "Macintosh", "MACINTOSH", "Web", "<Other>"
            ),
            "mobile_brand_name": biased_choice("Acme", "<Other>"),
            "mobile_model_name": biased_choice("Slab", "Chrome", "<Other>"),
            "language": biased_choice("EN-us", "e", "<Other>"),
            "web_info": {
                "browser": biased_choice("Safari", "<Other>"),
                "browser_version": biased_choice("87.0", ".1", "<Other>"),
            },
        },
        "geo": {
            "country": rng.choice(["Norland", "(not set)", "", None]),
            "city": rng.choice(NAMES),
        },
        "ecommerce": {
            "purchase_revenue": rng.choice([16.0, 2.25, -1.0, None]),
            "unique_items": 1,
        },
    }


def _random_event_header(rng, event_names):
    timestamp = START + rng.choice(OFFSETS)
    event_date = _micros_to_datetime(
        timestamp + rng.choice([0, 0, 0, 2 * MICROS_PER_DAY])
    ).strftime("%Y%m%d")
    return {
        "event_date": (
            event_date
            if rng.random() < 0.9
            else rng.choice(["20210431", "2021/01/07", "2021011", ""])
        ),
        "event_timestamp": timestamp,
        "event_name": rng.choice([*event_names, "purchase", "session_start"]),
        "user_pseudo_id": rng.choice(USERS),
        "platform": rng.choice(["WEB"] * 9 + ["", None]),
        "event_bundle_sequence_id": rng.randrange(2, 10**9),
    }


def _random_raw_event(rng):
    values = [
        {"string_value": "x"},
        {"string_value": "", "int_value": 3},
        {"int_value": -4},
        {"float_value": 1.5},
    ]
    keys = [
        "source",
        "value",
        "page_title",
        "page.title",
        "size (eu)",
        "platform",
        None,
    ]
    params = [
        {
            "key": rng.choice(keys),
            "value": rng.choice([*values, {"double_value": 16.0}, {}, None]),
        }
        for _ in range(rng.randrange(5))
    ]
    optional_fields = _random_event_objects(rng) | {
        "event_params": params,
        "items": [_random_item(rng) for _ in range(rng.randrange(4))],
    }
    sampled_fields = {
        name: value for name, value in optional_fields.items() if rng.random() < 0.9
    }
    return (
        _random_event_header(
            rng, [*KEPT_EVENTS, "add_to_cart", "Purchase", "view_item "]
        )
        | sampled_fields
    )


def _random_payload(rng):
    event = _random_raw_event(rng)
    for name in ("device", "geo", "items", "event_params"):
        if name in event and rng.random() < 0.2:
            event[name] = json.dumps(event[name])[: rng.choice([None, None, -1])]
    event["event_timestamp"] = rng.choice(
        [event["event_timestamp"], str(event["event_timestamp"])]
    )
    invalid_overrides = [
        {"event_name": ""},
        {"event_name": None},
        {"event_timestamp": "1.5"},
        {"event_timestamp": 2**63},
    ]
    payload = json.dumps(
        event | rng.choice([{"unknown": [1]}] * 12 + invalid_overrides),
        ensure_ascii=rng.random() < 0.5,
    )
    return rng.choice(
        [payload] * 20
        + [
            f" {payload}\n",
            payload[:-1],
            payload + payload,
            f"[{payload}]",
            "null",
            "no json",
            "",
            None,
        ]
    )


def _random_flat_event(rng):
    items = [_random_item(rng) for _ in range(rng.randrange(4))]
    items_json = json.dumps(items).replace('"9.5"', "9.5")
    malformed_items = [
        items_json[:-1],
        items_json + "]",
        json.dumps([*items, None]),
        json.dumps(_random_item(rng)),
        "[1]",
        "null",
        "",
        None,
    ]
    event = _random_event_header(rng, KEPT_EVENTS)
    has_order_id = event["event_name"] == "purchase" or rng.random() < 0.2
    return {
        **event,
        **dict(_flatten_dict(_random_event_objects(rng))),
        "items": rng.choice(
            [items_json] * 30
            + [f"  {items_json} ", json.dumps(items, indent=1), *malformed_items]
        ),
        "transaction_id": rng.choice(ORDERS) if has_order_id else None,
        "value": rng.choice([*PRICES, "32"]),
        "ga_session_id": rng.choice(["1", "1", "1", "2", "", None]),
        "engagement_time_msec": rng.choice(["12", "-3", "1.5", "{}", "", None]),
        "source": rng.choice(SOURCES),
        "page_location": rng.choice(URLS),
        "page_referrer": rng.choice(URLS[:4] + ["https://outside.example", None]),
        "page_title": rng.choice(NAMES),
    }


def _flatten_dict(fields, prefix=""):
    for name, value in fields.items():
        yield from (
            _flatten_dict(value, f"{prefix}{name}_")
            if isinstance(value, dict)
            else [(prefix + name, value)]
        )


def make_date_row(day):
    """Build the date dimension row for `day`."""
    return {
        "id": int(day.strftime("%Y%m%d")),
        "fecha": day,
        "anio": day.year,
        **dict.fromkeys(["dia", "dia_mes"], day.day),
        **dict.fromkeys(["mes", "mes_numero"], day.month),
        "dia_semana": day.isoweekday() % 7,
        "semana_anio": day.isocalendar().week,
        "numero_cuatrimestre": (day.month + 3) // 4,
        "fin_de_semana": day.isoweekday() > 5,
    }


def _random_product_version(rng, version_id):
    valid_from = START + rng.choice(OFFSETS) - MICROS_PER_WEEK
    valid_to = rng.choice(
        [
            None,
            valid_from - 1,
            valid_from + MICROS_PER_DAY - 1,
            valid_from + MICROS_PER_WEEK - 1,
            valid_from + 20 * MICROS_PER_WEEK,
        ]
    )
    return {
        "id": version_id,
        "categoria_id": rng.choice([*range(1, 10), None]),
        "nombre": rng.choice(NAMES),
        "precio": Decimal(rng.choice(["16", "9.5", "0", "-1", "3"])),
        "producto_activo_desde": _micros_to_datetime(valid_from),
        "producto_activo_hasta": valid_to and _micros_to_datetime(valid_to),
        "sku": rng.choice([*SKUS[:-3], None, "D", "E", "F", "G", "never priced"]),
        "is_current": (valid_to is None) != (rng.random() < 0.1),
        "flag_cambio_precio": rng.random() < 0.5,
    }


def _random_warehouse(rng, size):
    dates = [make_date_row(day) for day in DAYS]
    base_device = dict(
        zip(
            DEVICE_PROFILE,
            ["desktop", "macOS", "Safari", "WEB", "87", "Acme", "Slab", "en"],
            strict=True,
        )
    )
    devices = [
        base_device,
        base_device,
        base_device | {"tipo": "mobile"},
        base_device | {"tipo": None},
        base_device | {"model": None},
    ]

    def random_foreign_keys():
        return {
            "dispositivo_id": rng.choice([*range(7), None]),
            "fecha_id": rng.choice([*(row["id"] for row in dates), 1, None]),
            "producto_id": rng.choice([*range(26), None]),
            "usuario_id": rng.choice([*range(14), 1, 1, 1, 1, None]),
        }

    sales = [
        random_foreign_keys()
        | {
            "venta_id": 3 * i,
            "orden_id": (
                "(not set)" if rng.random() < 0.3 else str(rng.randrange(size // 5))
            ),
            "cantidad": rng.choice([Decimal(1), Decimal(1), Decimal(-1), None]),
            "monto": rng.choice(
                [Decimal("10.01"), Decimal("0.05"), Decimal(0), Decimal("-3.5"), None]
            ),
            "transaccion_exitosa": rng.choice([True, False, False, None]),
        }
        for i in range(size)
    ]
    events = [
        random_foreign_keys()
        | {
            "evento_id": 2 * i,
            "venta_id": rng.choice([None, None, 3, 4]),
            "pagina_id": rng.choice([0, 9, None]),
            "tipo": rng.choice(
                [
                    "view_item",
                    "add_to_cart",
                    "add_to_cart",
                    "begin_checkout",
                    "purchase",
                ]
            ),
            "cantidad": Decimal(rng.choice([1, 1, 2])),
        }
        for i in range(4 * size)
    ]
    return {
        "dw_fecha": dates,
        "dw_usuario": [
            {
                "id": i,
                "user_key": key,
                "pais": rng.choice(["Norland", "norland", "(not set)", None]),
            }
            for i, key in enumerate(["hot", "Ana", *map(str, range(40))], start=1)
        ],
        "dw_dispositivo": [device | {"id": i} for i, device in enumerate(devices)],
        "dw_categoria": [
            {"id": i, "nombre": name}
            for i, name in enumerate(["Home", "HOME", *"abcdef"], start=1)
        ],
        "dw_producto": [_random_product_version(rng, i) for i in range(1, 25)],
        "dw_pagina": [
            {"id": 4 * i, "url": url, "nombre": rng.choice(NAMES)}
            for i, url in enumerate(
                ["shop.example/a", "shop.example/b/", "Shop.example/unseen"]
            )
        ],
        "dw_ventas": sales,
        "dw_eventos": events,
    }
