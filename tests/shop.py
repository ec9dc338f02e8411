"""Synthetic retail test data covering edge cases, including invalid rows and corrupt files."""

import io
import zipfile
from collections.abc import Mapping
from datetime import datetime

at = datetime.fromisoformat


def build_zip_archive(
    members: Mapping[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


ITEM_HEADER = "order_id,order_item_id,product_id,seller_id,price,freight_value"
ORDER_HEADER = "order_id,customer_id,order_status,order_purchase_timestamp"

# Source files that pass the quality gate. The only unique customer has two addresses.
CLEAN_FILES = {
    "customers.csv": (
        "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n"
        'k1,ana,01000,"alpha, ""old""\ntown",AA\nk2,ana,20000,beta,BB\n'
    ),
    "sellers.csv": "seller_id,seller_zip_code_prefix,seller_city,seller_state\nv1,01000,alpha,AA\n",
    "products.csv": (
        "product_id,product_category_name,product_name_lenght,product_description_lenght,product_photos_qty\n"
        "w1,cama_mesa,10,100,2\n"
    ),
    "orders.csv": f"{ORDER_HEADER}\nn1,k1,delivered,2024-01-02 10:00:00\nn2,k2,shipped,2024-02-03T11:00:00\n",
    "order_items.csv": f"{ITEM_HEADER}\nn1,1,w1,v1,10.5,1\nn2,1,w1,v1,20.5,abc\n",
    "translation.csv": "product_category_name,product_category_name_english\ncama_mesa,bed_bath_table\n",
    "geolocation.csv": (
        "geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,geolocation_city,geolocation_state\n"
        "01000,-23.5,-46.5,alpha,AA\n"
    ),
}

ROWS = {
    # A duplicate point, null coordinates, a null zip prefix, and multiple spellings of one city.
    "geolocation": [
        (1000, -23.5, -46.5, "Álpha", "AA"),
        (1000, -23.5, -46.5, " A\u0301LPHA\t", "aa "),
        (1000, -22.0, None, "other", None),
        (20000, -22.75, -43.25, "beta", "BB"),
        (30000, None, None, "", " "),
        (None, -10.0, -50.0, "nowhere", "ZZ"),
    ],
    # u1 has two addresses, u2 has two unknown zip prefixes in one city, and c5 has a null customer_unique_id.
    "customers": [
        ("c1", "u1", 1000, "alpha", "AA"),
        ("c2", "u1", 20000, 'be"ta\\\n', "BB"),
        ("c3", "u2", 99999, "gamma", "CC"),
        ("c4", "u2", 99998, "gamma", "CC"),
        ("c5", None, 1000, "alpha", "AA"),
        (None, None, None, None, None),
    ],
    "sellers": [
        ("s1", 1000, "alpha", "AA"),
        ("s1", 1000, "alpha", "AA"),
        ("s2", 77777, "delta", "DD"),
        (None,) * 4,
    ],
    # p2 has no category translation, and p4 has conflicting photo counts.
    "products": [
        ("p1", "cama_mesa", 10, 100, 2),
        ("p2", "sem_traducao", 11, 110, 1),
        ("p3", None, None, None, None),
        ("p4", "impressoras", 12, 120, 4),
        ("p4", "impressoras", 12, 120, -1),
        (None, "cama_mesa", 1, 1, 1),
    ],
    "translation": [
        ("cama_mesa", "bed_bath_table"),
        ("impressoras", "3d_printers"),
        (None, "no_name"),
    ],
    # o3: invalid status, null timestamp. o4: unknown customer. o5: null status. o6: no items, timestamp in a DST gap.
    "orders": [
        ("o1", "c1", "delivered", at("2024-01-01 10:00")),
        ("o2", "c3", "shipped", at("2024-03-31 23:59:59")),
        ("o3", "c4", "lost", None),
        ("o4", "c9", "delivered", at("2024-04-01")),
        ("o5", "c5", None, at("2024-01-01 18:30")),
        ("o6", "c2", "created", at("2024-03-10 02:30")),
        (None, None, "delivered", at("2024-01-01")),
    ],
    # Items that differ only in order_item_id; unknown product, seller and order; negative and null amounts.
    "order_items": [
        ("o1", 1, "p1", "s1", 10.0, 1.0),
        ("o1", 2, "p1", "s1", 10.0, 1.0),
        ("o2", 1, "p2", "s2", 20.0, 2.0),
        ("o2", 2, "p9", "s1", 30.0, 3.0),
        ("o3", 1, "p3", "s9", -5.0, 0.0),
        ("o4", 1, "p1", "s1", 40.0, 4.0),
        ("o5", 1, "p4", "s1", None, -1.0),
        ("o9", 1, "p1", "s1", 50.0, 5.0),
        (None, None, None, None, None, None),
    ],
    # o1 has a duplicate and a late-arriving older update; o2 stays deleted; o9 is new, with tied timestamps.
    "order_updates": [
        (
            -9,
            "o1",
            "c1",
            "canceled",
            at("2024-02-29"),
            False,
            at("2024-05-20"),
            at("2024-05-20"),
        ),
        (
            -9,
            "o1",
            "c1",
            "canceled",
            at("2024-02-29"),
            False,
            at("2024-05-20"),
            at("2024-05-20"),
        ),
        (
            -8,
            "o2",
            "c3",
            "shipped",
            at("2024-03-31"),
            True,
            at("2024-05-21"),
            at("2024-05-21"),
        ),
        (-7, "o9", "c2", "created", None, False, at("2024-06-15"), at("2024-06-18")),
        (
            -6,
            "o9",
            "c2",
            "approved",
            at("2024-06-14"),
            False,
            at("2024-06-15"),
            at("2024-06-15"),
        ),
        (
            -5,
            "o1",
            "c1",
            "shipped",
            at("2024-01-01"),
            False,
            at("2024-05-01"),
            at("2024-07-20"),
        ),
        (
            -4,
            "o2",
            None,
            None,
            at("2024-03-31"),
            False,
            at("2024-05-02"),
            at("2024-07-20"),
        ),
    ],
    # p1 reverts to its original category, with a late-arriving update in between; p9 is new.
    "product_updates": [
        (-9, "p1", "impressoras", 10, 100, 2, at("2023-01-01"), at("2023-01-01")),
        (-8, "p1", "cama_mesa", 10, 100, 2, at("2024-06-01"), at("2024-06-01")),
        (-7, "p9", "impressoras", 5, 50, None, at("2024-06-02"), at("2024-06-02")),
        (-7, "p9", "impressoras", 5, 50, None, at("2024-06-02"), at("2024-06-02")),
        (-6, "p1", "cama_mesa", 99, 100, 2, at("2024-03-01"), at("2024-12-01")),
    ],
    # A valid archive, a truncated one, one with a corrupt unrelated member, and a nearly empty one.
    "source_archives": [
        (-1, "whole.zip", at("2024-01-01"), build_zip_archive(CLEAN_FILES)),
        (-2, "cut.zip", at("2024-01-02"), build_zip_archive(CLEAN_FILES)[:-30]),
        (
            -3,
            "flipped.zip",
            at("2024-01-03"),
            build_zip_archive(
                CLEAN_FILES | {"note.txt": "intact"}, zipfile.ZIP_STORED
            ).replace(b"intact", b"broken"),
        ),
        (
            -4,
            "bare.zip",
            at("2024-01-04"),
            build_zip_archive(
                {"orders.csv": ORDER_HEADER, "old/customers.csv": "a\nb\n"}
            ),
        ),
    ],
    "csv_files": [
        (
            -1,
            "order_items",
            "good.csv",
            at("2024-01-01"),
            f"\N{BOM}{ITEM_HEADER}\r\na,007,p,s,1.5e2,-.5\r\n\r\n",
        ),
        (
            -2,
            "order_items",
            "moved.csv",
            at("2024-01-02"),
            ' PRICE ,note,order_id,price\n"12,50","x\ny", b ,1\n3,,c',
        ),
        (
            -3,
            "order_items",
            "ragged.csv",
            at("2024-01-03"),
            f"{ITEM_HEADER}\nd,1.5\ne,2147483648,p,s,NaN,1d,more\n",
        ),
        (-4, "order_items", "empty.csv", at("2024-01-04"), ""),
        (-5, "orders", "header.csv", at("2024-01-05"), f"{ORDER_HEADER.upper()}\n"),
        (
            -6,
            "orders",
            "times.csv",
            at("2024-01-06"),
            f"{ORDER_HEADER}\nf,,,2023-02-30\ng,,,2024-03-10T02:30:00\n",
        ),
        (-7, "returns", "other.csv", at("2024-01-07"), "a\nb\n"),
    ],
}
