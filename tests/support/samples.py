"""Small test datasets. All data is synthetic, including the intentionally malformed text and corrupt files."""

import math
from datetime import date
from random import Random

from tests.support.files import (
    BILL_HEADER,
    USAGE_HEADER,
    csv_text,
    build_standard_workbook,
    workbook,
)
from tests.support.tables import hour

# An example small enough to verify by hand: 600 kg billed, 460 allocated and 140 overhead.
EXAMPLE_BILL = [
    (" a ", "Data Transfer Out", "shared", "network", 100.0),
    ("a", "Data Transfer Out", "reserved", "network", 60.0),
    ("a", "i3.4xlarge hour", "shared", "compute", 200.0),
    ("a", "gp3 GB-Month", "shared", "storage", 80.0),
    ("b", "Snapshot data transfer out", "unknown", "storage", 40.0),
    ("b", "Snapshot  data transfer out", "unknown", "storage", 20.0),
    ("b", "i3-4xlarge hour", "reserved", "compute", 0.0),
    ("a", "i3.4xlarge hour", "shared", "other", 100.0),
]
EXAMPLE_USAGE = [
    ("a", "Data Transfer Out", "p1", "eu.example.net", 0.125),
    ("a", "Data Transfer Out", "p2", "us.example.net", 0.125),
    ("a", "Data Transfer Out", "p4", "ap.example.net", 0.0),
    ("a", "i3.4xlarge hour", "p1", "eu.example.net", 0.375),
    ("a", "i3.4xlarge hour", "p3", "admin.example.net", 0.125),
    ("a", "gp3 GB-Month", "p4", "ap.example.net", 0.0),
    ("b", "i3-4xlarge hour", "p5", "edge.example.net", 0.03125),
    ("b", "Data Transfer Out", "p2", "us.example.net", 0.125),
    ("b", "orphan", "p6", "us.example.net", 0.09375),
]

# A negative share causes over-allocation on this key: 200 kg allocated against 100 kg billed.
UNRECONCILED_BILL = [("a", "disk", "shared", "storage", 100.0)]
UNRECONCILED_USAGE = [("a", "disk", "p1", "eu", 0.5), ("a", "disk", "p2", "eu", -0.25)]

LEVER_RULES = [
    ("transfer", "literal", "transfer OUT", 0.1),
    ("dotted", "literal", "i3.4x", 0.2),
    ("any_character", "regex", "^i3.4x", 0.3),
    ("accents", "regex", "ÜBER|監視", 0.5),
    ("everything", "literal", "", 0.05),
    ("free", "literal", "hour", 0.0),
    ("whole", "regex", "gp3.*month", 1.0),
    ("unused", "literal", "fax bridge", 0.9),
]

_HOT_KEY = ("a", "Data Transfer Out")
_PROVIDERS = ["a", "a", "\ta", "A", "b", "b\xa0", "a || x", "", " ", None]
_SKUS = [
    "y",
    "x || y",
    "i3.4xlarge hour",
    "I3-4xlarge  hour",
    "i3-4xlarge hour\u3000",
    "gp3 GB-Month",
    "gp3\nGB-Month",
    "gp3\u200b GB-Month",
    'Shelf 3.5", "deep" \\',
    "#Überwachung",
    "#überwachung",
    "監視 🌱",
    "Snapshot data transfer out, " + "and so on, " * 400,
    "",
    None,
    *(f"storage tier {number}" for number in range(12)),
]
_CATEGORIES = ["Disk", "Disk ", "Network", "NA", "", None]
_PROJECTS = [
    "43",
    "0043",
    " 43",
    "NA",
    "",
    None,
    *(f"prj-{number}" for number in range(40)),
]
_REGIONS = [
    "eu.hosting.example",
    "us.west.hosting.example",
    "Admin.hosting.example",
    "VPN-internal",
    "a.b",
    "NA",
    None,
]


def odd_tables() -> dict[str, list[tuple]]:
    """Generate all tables with nulls, NaN, padding, duplicates, similar keys and a hot key on a third of usage rows."""
    rng = Random(7)
    bill = [_generate_bill_line(rng) for _ in range(150)]
    bill += [
        ("c", "cancelled", "Disk", "Disk", 5.0),
        ("c", "overdrawn", "Disk", "Disk", 1e-8),
        *bill[:10],
    ]
    bill += [
        ("a", "outlier", "Disk", "Disk", 50.0),
        ("only billed", "y", "Disk", "Disk", 9.0),
    ]
    usage = [_random_usage_line(rng) for _ in range(400)]
    usage += [
        ("c", "cancelled", "43", "NA", 0.25),
        ("c", "cancelled", "0043", "NA", -0.25),
        *usage[:10],
    ]
    usage += [
        ("c", "overdrawn", "43", "NA", 0.5),
        ("c", "overdrawn", "debtor", "idle", -0.25),
    ]
    usage += [
        ("a", "outlier", "43", "NA", 1e-15),
        ("only used", "y", "unmatched", "no share", None),
    ]
    usage += [
        ("a", sku, f"prj-{n}", "NA", rng.random() / 99)
        for n in range(25)
        for sku in ("y", "z", "zz")
    ]
    bill_revisions = _revisions(
        rng, [_generate_bill_line(rng) for _ in range(40)] + bill[:30] * 2
    )
    usage_revisions = _revisions(
        rng, [_random_usage_line(rng) for _ in range(90)] + usage[:40] * 2
    )
    workbook_files, csv_exports = _generate_deliveries(rng)
    return {
        "bill": bill,
        "usage": usage,
        "bill_revisions": bill_revisions,
        "usage_revisions": usage_revisions,
        "workbook_files": workbook_files,
        "csv_exports": csv_exports,
        "lever_rules": LEVER_RULES,
    }


def _key(rng: Random, hot_key_probability: float) -> tuple:
    return (
        _HOT_KEY
        if rng.random() < hot_key_probability
        else (rng.choice(_PROVIDERS), rng.choice(_SKUS))
    )


def _generate_bill_line(rng: Random) -> tuple:
    edge_case_kg = rng.choice([0.0, 1e-7 * rng.random(), -rng.random(), None, math.nan])
    kg = edge_case_kg if rng.random() < 0.4 else rng.lognormvariate(3, 1)
    return *_key(rng, 0.1), rng.choice(_CATEGORIES), rng.choice(_CATEGORIES), kg


def _random_usage_line(rng: Random) -> tuple:
    share = (
        rng.choice([0.0, 0.0, None, math.nan])
        if rng.random() < 0.3
        else rng.random() / 100
    )
    return *_key(rng, 1 / 3), rng.choice(_PROJECTS), rng.choice(_REGIONS), share


def _revisions(rng: Random, lines: list[tuple]) -> list[tuple]:
    """Generate revisions on day boundaries so many timestamps tie or are exactly 72 hours apart. Includes duplicates."""
    revisions = []
    for revision_id, line in zip(
        rng.sample(range(500), len(lines)), lines, strict=True
    ):
        revised_hour = 24 * rng.randrange(8)
        received_hour = revised_hour + rng.choice([-0.0001, 0.5, 24, 24.0001, 200])
        change_type = rng.choice(["upsert", "upsert", "delete", "Delete"])
        revisions.append(
            (revision_id, change_type, *line, hour(revised_hour), hour(received_hour))
        )
    return revisions + revisions[::7]


def _generate_deliveries(rng: Random) -> tuple[list[tuple], list[tuple]]:
    contents, exports = [], []
    for workbook_index in range(14):
        bill = [
            _replace_nan(_generate_bill_line(rng)) for _ in range(rng.randrange(25))
        ]
        usage = [
            _replace_nan(_random_usage_line(rng)) for _ in range(rng.randrange(40))
        ]
        contents.append(
            build_standard_workbook(
                [
                    ("a", "Data Transfer Out", "Disk", "Disk", 5.0 + workbook_index),
                    *bill,
                ],
                usage,
            )
        )
        bill_csv_rows = [
            (*line[:4], f"{line[4]:.2f}" if isinstance(line[4], float) else line[4])
            for line in bill
        ]
        usage_csv_rows = [
            (*line[:4], f"{line[4]:.0%}" if isinstance(line[4], float) else "junk")
            for line in usage
        ]
        candidates = [
            ("SKUs", csv_text(BILL_HEADER, *bill_csv_rows)),
            ("Projects", csv_text(USAGE_HEADER, *usage_csv_rows)),
        ] * 3
        candidates += [
            ("SKUs", csv_text(BILL_HEADER, [*"abcd", "3d"])),
            ("Projects", ""),
            ("Other", csv_text(USAGE_HEADER)),
        ]
        for export_index, (sheet, text) in enumerate(
            rng.sample(candidates, workbook_index % 5)
        ):
            exports.append(
                (
                    f"{workbook_index}-{export_index}.csv",
                    f"{workbook_index}.xlsx",
                    sheet,
                    hour(rng.randrange(2)),
                    text,
                )
            )
    contents += [
        b"",
        contents[0][:200],
        workbook({"SKUs": [BILL_HEADER]}),
        workbook({"SKUs": [BILL_HEADER[:3]], "Projects": []}),
        build_standard_workbook([("a", "y", "Disk", "Disk", "1,204.50")], []),
        build_standard_workbook([], []),
        build_standard_workbook(UNRECONCILED_BILL, UNRECONCILED_USAGE),
    ]
    months = [date(2024, month, 1) for month in (1, 2, 3, 5)]
    files = [
        (
            f"{workbook_index}.xlsx",
            rng.choice(["x", "y"]),
            rng.choice(months),
            hour(rng.randrange(4)),
            content,
        )
        for workbook_index, content in enumerate(contents)
    ]
    files.append(("no account.xlsx", None, months[0], hour(9), contents[1]))
    files.append(("no month.xlsx", "x", None, hour(9), contents[2]))
    exports.append(
        ("stray.csv", "never came.xlsx", "Projects", hour(0), csv_text(USAGE_HEADER))
    )
    return files + files[::5], exports + exports[::5]


def _replace_nan(line: tuple) -> tuple:
    return *line[:4], "NaN" if line[4] is math.nan else line[4]
