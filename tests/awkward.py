"""Small synthetic input tables covering edge cases and data quality issues."""

import random
from datetime import UTC, date, datetime, timedelta

NAN = float("nan")
FIRST_SATURDAY = date(2021, 1, 2)

THEME_NAMES = {
    0: "unclaimed",
    1: "oat crunch",
    2: "oat crunch",
    3: ' thick, "hearth" \\ style ',
    4: "crème 🌿",
    5: "crème ｗ",
    6: "two\nlines\r\nand a return\r",
    7: "",
    8: "NA",
    9: "never sold",
}
VENDORS = ["A", "A", "A", "B", "B", "C", "a", "A ", "NA", "", None]
BAD_KEYS = [
    0,
    -20210102,
    2021012,
    20210229,
    20211301,
    20210100,
    99999999,
    120210102,
    2**63 - 1,
]
BAD_DATES = [
    None,
    "",
    "NA",
    "31-02-2022",
    " 1-1-2022",
    "1-1-2022\n",
    "1-1-22",
    "1-1-+2022",
    "001-1-2022",
    "1-1-0000",
]


def edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    sales = _make_sales(rng)
    return {
        "product_sales": sales,
        "search_volumes": _make_searches(rng),
        "social_posts": _make_posts(rng),
        "product_vendors": [
            (product, VENDORS[product % len(VENDORS)]) for product in range(28)
        ]
        + [(1, "B"), (2, "A", "a note", None, "NA"), (99, "D")],
        "product_themes": [
            (product, theme)
            for product in range(1, 30)
            for theme in {product % 9, product % 4}
        ]
        + [(1, 1), (2, 77), (99, 9)],
        "themes": list(THEME_NAMES.items()),
        "model_panel": _make_panel(rng),
        "sales_revisions": _make_revisions(rng, sales),
        "csv_drops": _make_csv_drops(),
    }


def _make_sales(rng: random.Random) -> list[tuple]:
    def sample_measure() -> float | None:
        return (
            rng.choice([0.0, -0.0, None, NAN, -2.5])
            if rng.random() < 0.2
            else rng.randrange(1, 4000) / 4
        )

    rows = [(key, 1, 5.0, 1, 0.0) for key in BAD_KEYS]
    for product in range(30):
        for week in range(12 if product % 9 == 7 else 120):
            if rng.random() < 0.6:
                day = FIRST_SATURDAY + timedelta(
                    weeks=week, days=rng.choice([0] * 20 + [1, -3])
                )
                units = (
                    rng.choice([0, None, -1])
                    if rng.random() < 0.15
                    else rng.randrange(1, 50)
                )
                row = (
                    int(f"{day:%Y%m%d}"),
                    product,
                    sample_measure(),
                    units,
                    0.0 if product == 5 else sample_measure(),
                )
                rows += [row] * (8 if product == 1 else 1)
    # Returns that exactly offset sales: product 40 nets to zero units and product 41 to zero pounds.
    return rows + [
        (20240229, 40, 3.0, 2, 4.0),
        (20240229, 40, 3.0, -2, 4.0),
        (20240229, 40, 3.0, 5, 0.0),
        (20240229, 41, 3.0, 2, 4.0),
        (20240229, 41, 3.0, 2, -4.0),
        (20240229, 41, 3.0, 5, 0.0),
        (20240229, 41, 3.0, None, 0.0),
    ]


def _make_searches(rng: random.Random) -> list[tuple]:
    rows = [
        (date_str, "google", 3, 1, 1, 2022)
        for date_str in [*BAD_DATES, "2022-03-14", "1/1/2022"]
    ]
    for _ in range(2500):
        day = FIRST_SATURDAY + timedelta(rng.randrange(-400, 800))
        theme = rng.choice([0, 1, 2, 3, 4, 7, 88, None])
        if theme == 3 and day.year == 2021:
            continue
        platform = rng.choice(
            ["google"] * 4
            + ["chewy", "amazon", "walmart", "Google", "amazon ", "", "NA", None]
        )
        volume = (
            0
            if theme == 4 and day < date(2020, 12, 27)
            else rng.choice([None, 0, *range(1, 30)])
        )
        rows.append((f"{day:%d-%m-%Y}", platform, volume, theme, 1, day.year))
        if rng.random() < 0.1:
            rows.append(
                (f"{day.day}-{day.month}-{day.year}", platform, volume, theme, 2, None)
            )
    return rows


def _make_posts(rng: random.Random) -> list[tuple]:
    rows = [
        (1, date_str, 3)
        for date_str in [
            *BAD_DATES,
            "13/1/2022",
            "1/1-2022",
            "2022/1/1",
            "2022-1-1 00:00",
        ]
    ]
    for _ in range(2500):
        day, theme = FIRST_SATURDAY + timedelta(rng.randrange(-30, 800)), rng.choice(
            [0, 2, 3, 4, 5, 7, 89, None]
        )
        date_strings = [
            f"{day.month}/{day.day}/{day.year}",
            f"{day:%m-%d-%Y}",
            f"{day.year}-{day.month}-{day.day}",
        ]
        count = 0 if theme == 7 else rng.choice([None, 0, 10**9, *range(1, 40)])
        rows += [
            (theme, date_str, count)
            for date_str in rng.sample(date_strings, rng.choice([1, 1, 1, 2]))
        ]
    return rows


def _make_panel(rng: random.Random) -> list[tuple]:
    rows = []
    for row_id in range(400):
        theme = rng.choice([0, 1, 1, 1, 3, 4, 5, 7])
        theme_name = THEME_NAMES[theme] if row_id > 11 else f"only once {row_id}"
        price = rng.uniform(2, 9)
        posts = rng.randrange(500)
        searches = 7 if theme == 3 else rng.randrange(900)
        units = rng.randrange(40)
        competitor_units = rng.randrange(1, 900)
        pounds = (
            50.0
            if theme == 7
            else 900 + 70 * theme - 40 * price + posts + searches / 2 + rng.gauss(0, 20)
        )
        measures = [
            pounds,
            price * units,
            units,
            rng.uniform(1, 9e4),
            rng.uniform(1, 9e3),
            competitor_units,
            posts,
        ]
        measures += [searches, rng.randrange(9), rng.randrange(90), 0, searches + 9]
        if rng.random() < 0.12:
            missing_index = rng.randrange(len(measures))
            measures[missing_index] = (
                NAN
                if isinstance(measures[missing_index], float) and rng.random() < 0.5
                else None
            )
        rows.append(
            (
                row_id,
                FIRST_SATURDAY + timedelta(weeks=rng.randrange(150)),
                theme_name,
                *measures,
            )
        )
    return [*rows, (400, *rows[-1][1:]), (401, FIRST_SATURDAY, "nothing known")]


def _make_revisions(rng: random.Random, sales: list[tuple]) -> list[tuple]:
    keys = [row[:2] for row in rng.sample(sales, 25)] + [
        (20250104, 3),
        (20250104, 500),
        (20210229, 3),
        (0, 4),
    ]
    rows = []
    for revision_id in rng.sample(range(1000), 90):
        revised_at = datetime(2025, 1, rng.randrange(1, 4), tzinfo=UTC)
        measures = (
            rng.choice([0.0, None, 8.5]),
            rng.choice([0, None, 3]),
            rng.choice([0.0, None, NAN, 1e4, 2.25]),
        )
        rows += [(revision_id, revised_at, *rng.choice(keys), *measures)] * rng.choice(
            [1, 1, 2]
        )
    return rows


def _make_csv_drops() -> list[tuple]:
    sales_header = "system_calendar_key_N,product_id,sales_dollars_value,sales_units_value,sales_lbs_value"
    sales_lines = [
        "20240106,7,1.5,2,3",
        '"20240106.0","8.00",NA,"NA",""',
        "",
        "20240106,-007,-0.50,-0,0",
        "20240106,9223372036854775807,1,1,1",
        "20240106,9223372036854775808,1,1,1",
        "20240106,7,1e3,2,3",
        "20240106,7,.5,2,3",
        "20240106,7,5.,2,3",
        "20240106,7, 1,2,3",
        "20240106,7,1,2.5,3",
        "20240106,+7,1,2,3",
        "20240106,,1,2,3",
        "20240230,7,1,2,3",
        ",7,1,2,3",
        "20240106,7,1,2",
        "20240106,7,1,2,3,",
        '20240106,7,"1,204",2,3',
        '20240106,7,"1,2,3',
        '20240106,7,"1"0,2,3',
        sales_header,
        " ",
    ]
    files = [
        ("sales", "\n".join([sales_header, *sales_lines])),
        ("sales", "\ufeff" + "\r\n".join([sales_header, *sales_lines, ""])),
        (
            "sales",
            f",{sales_header},product_id\n0,20240106,7,1,2,3,junk\n1,20240106,7,1,2,3,junk\r",
        ),
        ("sales", f"\n{sales_header}\n20240106,7,1,2,3"),
        ("sales", sales_header.lower() + "\n20240106,7,1,2,3"),
        ("sales", sales_header),
        ("sales", sales_header),
        ("sales", sales_header),
        ("sales", ""),
        ("sales", ""),
        ("sales", None),
        ("sales", "\ufeff"),
        ("Sales", sales_header + "\n20240106,7,1,2,3"),
        ("weather", None),
        ("theme", sales_header),
        (
            "search",
            'Claim_ID,"date",platform,searchVolume\n1,2-3-2024,google ,8.0\nNA,02-03-2024,,',
        ),
        ("search", "Claim_ID,date,platform,searchVolume\n1,3/2/2024,a,1\nx,,a,1"),
        (
            "social",
            "Theme Id,published_date,total_post\n4.0,3/2/2024,1\n,junk,\n4,2024-3-2,7.5\n4,,0\n,,",
        ),
        ("product_vendor", 'PRODUCT_ID,Vendor,,,\n1,A ,,"x,y",\n2,NA,,,\nNA,B,,,\n3,B'),
        ("product_theme", "CLAIM_ID,PRODUCT_ID\n1,2\n1,2\n,2\n1,"),
        (
            "theme",
            'CLAIM_ID,Claim Name\n1,"thick, ""hearth"" style"\n2, crème 🌿 \n3,""""\n4,',
        ),
        ("theme", 'CLAIM_ID,Claim Name\n5,"' + '""é,' * 9000 + '"'),
        ("theme", 'CLAIM_ID,"Claim Name\n1,oat'),
    ]
    return [
        (n, dataset, datetime(2025, 1, 9 - n % 2, tzinfo=UTC), text)
        for n, (dataset, text) in enumerate(files)
    ]
