"""Edge-case rows for tests. All data, including the corrupt messages, is synthetic."""

import json
from datetime import date

from tests.support import event, messages, payload, parse_utc

NOON = "2024-12-20T12:00:00"
SPECIAL_CHARS_TEXT = ' a "quoted", back\\slashed\r\nname\twith 🛒 '


def order(
    order_id: str | None, at: str | None = NOON, loaded: str = "2024-12-21", **overrides
) -> dict:
    """Build a raw order record with valid defaults that the arguments can override."""
    return {
        "order_id": order_id,
        "user_id": "u1",
        "session_id": "s1",
        "order_timestamp": at,
        "items_count": 1,
        "total_amount": 10.0,
        "discount_applied": 0.1,
        "shipping_cost": 2.0,
        "order_status": "completed",
        "items": [line("p1")],
        "ingestion_timestamp": parse_utc(loaded),
        **overrides,
    }


def line(product_id: str | None, price: object = 10.0, quantity: object = 1) -> dict:
    return {"product_id": product_id, "price": price, "quantity": quantity}


def order_payload(order_id: str | None, at: str | None = NOON, **overrides) -> str:
    """Build the JSON payload of an `order`, without its ingestion timestamp."""
    record = order(order_id, at, **overrides)
    del record["ingestion_timestamp"]
    return json.dumps(record)


def metric_payload(
    at: str | None, value: object = 1.0, event_type: str | None = "click"
) -> str:
    """Build the JSON payload of a metric message."""
    return json.dumps({"event_type": event_type, "timestamp": at, "value": value})


_TIMESTAMPS = (
    "2024-12-20",
    "2024-12-31 23:30:00-01:00",
    "2025-01-01T00:30:00+01:00",
    "2025-01-02T20:00:00Z",
    "2025-01-02T21:59:59.999999+02:00",
    "2024-01-01T23:59:59.999999",
    "2019-12-31T23:59:59",
    "2030-12-31T23:59:59",
    "1970-01-01T00:00:00",
    "1970-01-01T00:00:00.5+03:00",
    "1582-10-10",
    "0001-01-01T00:00:00",
    "2024-02-30T10:00:00",
    "2024-12-20T24:00:00",
    "2024-12-20T10:15",
    "2024",
    "1734696000",
    "",
    None,
)
_FUNNEL_ACTIONS = ("product_view", "add_to_cart", "checkout_start", "purchase")
_EVENTS = [
    *(event(f"time-{index}", timestamp) for index, timestamp in enumerate(_TIMESTAMPS)),
    event("", NOON, user_id="", session_id="", action="", product_id="", ip_address=""),
    event(
        None,
        None,
        user_id=None,
        session_id=None,
        action=None,
        session_duration_sec=None,
    ),
    event(
        "text",
        NOON,
        product_name=SPECIAL_CHARS_TEXT,
        action="\tClick ",
        country=" éAST  o'vale-nord",
    ),
    event("tie", NOON, username=None, country="b"),
    event("tie", NOON, username="Z", country="a"),
    event("tie", NOON, username="é", country=None),
    event("spelling", "2024-12-20T13:00:00+01:00", action="click"),
    event("spelling", NOON, action="search"),
    event(
        "moved", "2023-03-05T10:00:00", "2024-11-20", session_id="left", user_id="gone"
    ),
    event("moved", "2024-12-02T10:00:00", "2024-12-03", session_id="joined"),
    event("moved", "2024-11-25T10:00:00", "2024-12-18", session_id="outdated"),
    event(
        "half",
        NOON,
        user_id="halves",
        product_id="p1",
        price=1.005,
        session_duration_sec=-1,
    ),
    event("long", NOON, product_id="p2", price=-3.5, session_duration_sec=2**31 - 1),
    event(
        "longer", NOON, product_id="p2", device=" IPAD", session_duration_sec=2**31 - 1
    ),
    *(
        event(action, NOON, session_id="instant", action=action, product_id="p1")
        for action in _FUNNEL_ACTIONS
    ),
    *[event("copied", NOON, action="add_to_cart", product_id="p2")] * 400,
]
_ORDERS = [
    order("sound"),
    order("", user_id="", session_id=""),
    order(None),
    order("undated", "soon"),
    order("updated", order_status="pending"),
    order("updated", loaded="2024-12-22", order_status=" Cancelled "),
    order("tied", items=[line("p1"), line("p2")]),
    order("tied", items=[line("p1")]),
    order("bare", items=None, user_id=None, total_amount=None, order_status=None),
    order("empty", items=[], discount_applied=1.5),
    order("holes", items=[None, line(None), line("p1", None), line("p2", 1.0, 0)]),
    order("within a cent", total_amount=10.005),
    order("week later", "2024-12-27T12:00:00"),
]
_NON_OBJECT_PAYLOADS = (
    None,
    "",
    "  ",
    "hello",
    "17",
    "null",
    "[]",
    '[{"event_id": "in-array"}]',
)
_MALFORMED_PAYLOADS = (
    '{"event_id": "cut',
    '{"event_id": "trailed"} x',
    "{'event_id': 'single'}",
    "{}{}",
)
_EVENT_MESSAGES = (
    *_NON_OBJECT_PAYLOADS,
    *_MALFORMED_PAYLOADS,
    "{}",
    '{"test": true}',
    *(
        payload(f"time-{index}", timestamp)
        for index, timestamp in enumerate(_TIMESTAMPS)
    ),
    payload("", NOON, user_id="", session_id="", action="", device="", country=""),
    payload("quoted", NOON, price="19.5", session_duration_sec="7"),
    payload("wordy", NOON, price="n/a", session_duration_sec="7.5"),
    payload(
        "nested", NOON, price={"amount": [1]}, session_duration_sec=[2], country="after"
    ),
    payload("numeric", NOON, user_id=42, username=True, price=3),
    payload("text", NOON, product_name=SPECIAL_CHARS_TEXT),
    json.dumps(json.loads(payload("spread", NOON)), indent=2),
    *[payload("checkout", NOON, action=" Checkout_Start")] * 2,
    *(
        payload("unset clock", timestamp, action="checkout_start")
        for timestamp in ("0001-01-01", "9999-12-31")
    ),
)
_ORDER_MESSAGES = (
    *_NON_OBJECT_PAYLOADS,
    *_MALFORMED_PAYLOADS,
    order_payload("b", "2024-12-20T12:30:00"),
    order_payload("a", "2024-12-20T12:30:00", items=[]),
    order_payload("a", "2024-12-20T12:30:00", items=None, order_status="cancelled"),
    order_payload("quoted", session_id="s2", total_amount="10", items_count="1"),
    order_payload(
        "holes", session_id="s2", items=[None, line("p1", "9.5", 2), {}], country="x"
    ),
    order_payload(None),
)
_METRIC_MESSAGES = (
    *_NON_OBJECT_PAYLOADS,
    *_MALFORMED_PAYLOADS,
    *(
        metric_payload("2024-12-31T21:10:30", 2, event_type)
        for event_type in ("", None, "007", "a/b=c", "é", " ")
    ),
    metric_payload("2024-12-31T21:10:29.999999", "3", "valueless"),
    metric_payload("1969-12-31T23:00:00"),
    metric_payload("later"),
)

EDGE_CASE_TABLES = {
    "user_events": _EVENTS,
    "session_events": _EVENTS,
    "order_events": _ORDERS,
    "batch_orders": _ORDERS,
    "page_view_events": [
        event("v1", NOON, referrer=" Social", load_time_ms=5, page_url=" /A ?x=?"),
        event("v2", NOON, referrer="email", load_time_ms=0),
        event("v3", "2024-12-27T11:00:00", referrer="DIRECT", load_time_ms=7),
        event("v4", NOON, referrer="search", user_id=None),
    ],
    "event_messages": messages(_EVENT_MESSAGES, first_offset=10**9),
    "order_messages": messages(_ORDER_MESSAGES, first_offset=10**9),
    "metric_messages": messages(
        _METRIC_MESSAGES, first_offset=10**9, received="2024-12-31T21:11"
    ),
    "user_profiles": [
        {"user_id": "u1", "registration_date": date(2024, 12, 22)},
        {"user_id": ""},
    ],
    "product_catalog": [
        {
            "product_id": "p1",
            "product_name": SPECIAL_CHARS_TEXT,
            "cost": 4.0,
            "stock_quantity": 0,
        },
        {"product_id": ""},
    ],
}
