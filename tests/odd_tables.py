"""Generate a small snapshot of edge-case rows. All test data here is synthetic, including the malformed text.

The snapshot covers dangling foreign keys, duplicate bridge rows, multiple CVSS scores per CVE,
irregular JSON and skewed keys that account for a third of their table.
"""

import csv
import io
import json
import random
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal
from html import escape
from pathlib import Path

from cvelake import schemas
from tests.tables import write_rows

SITE = "https://vulnwatch.example"
PRIMARY_SOURCE = "analyst@registry.example"
RUN_TIME = datetime(2025, 10, 17)

CVE_IDS = [f"CVE-{2018 + number % 8}-{number:04d}" for number in range(160)]
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "nan",
    " None ",
    "cve-2020-0002",
    " CVE-2021-0003\u00a0",
    "GHSA-1",
    "CVE-２０２１-1",
]
VALID_DATES = [
    "Sept. 7, 2024, 9:15 p.m.",
    "OCTOBER 16, 2025, 12 AM",
    "oct 16, 2025, noon",
    "Oct. 16, 2025, midnight",
    "\u00a0May 1, 2009\t",
    "Feb. 29, 2024, 12:30 p.m.",
    "2025-10-16",
    "2025-10-16t23:59:59.25",
    "2021-01-03 04:05:06",
]
INVALID_DATES = [
    None,
    "",
    "nan",
    "Feb. 30, 2024",
    "2023-02-29",
    "May 1, 2020, 13 p.m.",
    "2020-01-01T24:00:00",
    "7 May 2020",
]
FLAGS = [
    None,
    "",
    "Yes !",
    " TRUE ",
    "No",
    "n/a",
    "maybe",
    "nan",
    "Not Remotely Exploitable",
]
CATEGORIES = [
    None,
    "",
    "undefined",
    "Unknown",
    "nan",
    " Memory\u00a0",
    "Memory",
    "memory",
    "Injection",
    "Zugriff é",
]
WORDS = "heap overflow sql injection kernel memory session fixation the a x panel Login İD 4k 缓冲 it's".split()
VENDORS = [
    "Acme",
    "ACME",
    " acme\u00a0",
    "Émile",
    "éMILE",
    "A\u00a0B",
    "a b",
    "Brindlewex",
    "Old BRINDLEWEX",
    "v" * 256,
]
PRODUCTS = [
    "Hub",
    "hub ",
    "Cam",
    'The "19" Panel',
    "C:\\Tools",
    "Система",
    "p" * 256,
    7,
]
SOURCES = [
    PRIMARY_SOURCE,
    PRIMARY_SOURCE,
    f"\u00a0{PRIMARY_SOURCE} ",
    "Lab@b.example",
    "lab@b.example",
    "",
    None,
    " ",
    "s" * 99 + " tail",
]
SEVERITIES = [
    "CRITICAL",
    "CRITICAL",
    "HIGH",
    "HIGH",
    "MEDIUM",
    "LOW",
    None,
    None,
    "",
    "High",
    "VERY CRITICAL",
]
SCORES = [
    "7.5",
    " 9.85 ",
    "10",
    "10.04",
    "10.05",
    "-0.04",
    "-0.05",
    "+3.",
    ".5",
    "100",
    "1e1",
    "7,5",
    "",
    None,
    9.0,
    4,
]
VERSIONS = [
    "CVSS 2.0",
    "CVSS 2.0",
    "CVSS 3.0",
    "CVSS 3.1",
    "CVSS 3.1",
    "CVSS 3.1",
    "CVSS 4.0",
    "CVSS 3",
    "cvss 3.1",
]
VECTOR_COMPONENTS = [
    "AV:N",
    "AV:N",
    "AV:L",
    " AV : A ",
    "av:P",
    "AC:L",
    "AC:L",
    "AC:H",
    "AC:LL",
    "AC:",
    "Au:N",
    "AU:S",
    "PR:N",
    "UI:N",
    "UI:R",
    "C:H",
    "I:H",
    "A:H",
    "C:C",
    "A:P:x",
    "E:P",
    "MAV:N",
    "vc:H",
    "SA:Long",
    "no colon",
    "",
]
EDGE_CASE_JSON = [
    None,
    "",
    "nan",
    "None",
    "{bad",
    "null",
    " [] ",
    "{ }",
    "5",
    '"text"',
    "[1]",
    "[null, {}]",
    "[1] x",
    "['a']",
]


def write_edge_case_snapshot(snapshot_dir: Path, seed: int = 1) -> str:
    generator = _SnapshotGenerator(seed)
    tables = {
        schemas.DATA_FILES: generator.files(),
        schemas.ID_LIST: generator.id_list(),
        schemas.SITE_PAGES: generator.pages(),
        schemas.SCRAPED_RECORDS: generator.records(),
        schemas.BRONZE: generator.bronze(),
        schemas.SILVER: generator.silver(),
        **generator.gold(),
    }
    second_generator = _SnapshotGenerator(seed + 1)
    tables |= {
        schemas.IMPORTED_RECORDS: second_generator.records(),
        schemas.STOP_WORDS: [
            dict(word=word)
            for word in ("the", "a", "of", "s", "after", "other", "panel")
        ],
        schemas.STAGED_GOLD: second_generator.staged_gold(),
    }
    for spec, rows in tables.items():
        generator.shuffle(rows)
        for part in range(2):
            write_rows(snapshot_dir, spec, rows[part::2])
    return str(snapshot_dir)


def create_zip_archive(members: dict[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def obfuscate_email(address: str, key: int = 0x5A) -> str:
    return bytes([key, *(ord(char) ^ key for char in address)]).hex()


class _SnapshotGenerator(random.Random):
    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def sometimes(self, value, fallback=None):
        return value if self.random() < 0.85 else fallback

    def time(self):
        days = self.skewed(
            [
                3,
                -2,
                0,
                30,
                31,
                90,
                183,
                290,
                365,
                730,
                731,
                1096,
                1826,
                5768,
                5769,
                self.randrange(900),
            ]
        )
        return (
            RUN_TIME
            - timedelta(days=days)
            + timedelta(hours=self.choice([0, 0, 2.5, 23]))
        )

    def date_text(self):
        return self.sometimes(self.choice(VALID_DATES), self.choice(INVALID_DATES))

    def text(self):
        plain_text = self.choice([" ", ", ", "-"]).join(
            self.choices(WORDS, k=self.randrange(9))
        )
        return self.sometimes(
            plain_text,
            self.choice([None, "nan", ' "quoted",\r\nnext \\n line\\', "#\r", "\n"]),
        )

    def vector(self):
        valid_vector = "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/C:H/I:H/A:H"
        return self.choice(
            [
                valid_vector,
                "PR:N/UI:N",
                *("/".join(self.choices(VECTOR_COMPONENTS, k=9)) for _ in range(3)),
            ]
        )

    def json_column(self, field_generators):
        def make_entry():
            return {
                name: generate()
                for name, generate in field_generators.items()
                if self.random() < 0.9
            }

        entries = [make_entry() for _ in range(self.randrange(1, 5))]
        mixed_entries = [
            1,
            *entries,
            json.dumps(make_entry()),
            [make_entry()],
            None,
            entries[0],
        ]
        return self.sometimes(
            json.dumps(self.choice([entries, entries, entries[0], mixed_entries])),
            self.choice(EDGE_CASE_JSON),
        )

    def record(self, cve_id):
        product_pools = {"vendor": VENDORS, "product": PRODUCTS}
        product_generators = {
            name: lambda pool=pool: self.sometimes(self.skewed(pool), " ")
            for name, pool in product_pools.items()
        }
        score_pools = dict(
            score=SCORES,
            version=VERSIONS,
            severity=SEVERITIES,
            impact_score=SCORES,
            source=SOURCES,
        )
        score_generators = {
            name: lambda pool=pool: self.choice(pool)
            for name, pool in score_pools.items()
        }
        score_generators["vector"] = lambda: self.sometimes(self.vector(), "\u00a0")
        if self.random() < 0.7:
            score_generators["source_identifier"] = lambda: self.choice(SOURCES)
        return dict(
            cve_id=cve_id,
            title=self.text(),
            description=self.text(),
            published_date=self.date_text(),
            last_modified=self.date_text(),
            remotely_exploit=self.choice(FLAGS),
            source_identifier=self.choice(SOURCES),
            category=self.choice(CATEGORIES),
            affected_products=self.json_column(
                product_generators | {"id": lambda: self.choice(["1", 2.0, None])}
            ),
            cvss_scores=self.json_column(score_generators),
            url=self.sometimes(f"{SITE}/vuln/detail/{cve_id}"),
        )

    def records(self):
        rows = [
            self.record(self.skewed(CVE_IDS[40:120] + EDGE_CASE_IDS))
            | dict(
                record_id=3 * i,
                scraped_at=RUN_TIME - timedelta(hours=self.randrange(90)),
                legacy_source="old",
            )
            for i in range(200)
        ]
        return rows + self.choices(rows, k=40)

    def bronze(self):
        flags = [True, False, None]
        ids = [*CVE_IDS[:70], "", " "]
        return [
            self.record(cve_id)
            | dict(remotely_exploit=self.choice(flags), loaded_at=self.time())
            for cve_id in ids
        ]

    def cve(self, cve_id, make_timestamp):
        timestamp_columns = (
            "published_date",
            "last_modified",
            "loaded_at",
            "created_at",
            "updated_at",
        )
        predicted_category = self.choice([None, None, "Memory", "Injection", ""])
        typed_fields = dict(
            remotely_exploit=self.choice([True, False, None]),
            predicted_category=predicted_category,
        )
        return (
            self.record(cve_id)
            | typed_fields
            | {name: make_timestamp() for name in timestamp_columns}
        )

    def silver(self):
        return [
            self.cve(cve_id, lambda: self.sometimes(self.time()))
            for cve_id in CVE_IDS[50:130]
        ]

    def gold(self):
        dim_cve_ids = CVE_IDS[90:]
        referenced_cve_ids = CVE_IDS[90:140] + CVE_IDS[80:84]
        score_tenths = [None, None, 0, 39, 70, 75, 98, 100, 101]

        def random_score():
            return (
                None
                if (value := self.choice(score_tenths)) is None
                else Decimal(value) / 10
            )

        def make_fact(index):
            return dict(
                fact_id=2 * index,
                cve_id=self.skewed(referenced_cve_ids),
                source_id=self.choice([1, 1, 1, 2, 5, 9]),
                cvss_version=self.choice(VERSIONS),
                cvss_score=random_score(),
                cvss_severity=self.choice(SEVERITIES),
                cvss_vector=self.vector(),
                cvss_exploitability_score=random_score(),
                cvss_impact_score=random_score(),
            )

        vendors = [*VENDORS[:2], *VENDORS[5:9], "Lone", "Idle"]
        sources = {1: PRIMARY_SOURCE, 2: PRIMARY_SOURCE, 5: "unknown"}
        vendor_ids = [*range(3, 10), 99]
        return {
            schemas.DIM_CVE: [
                self.cve(cve_id, self.time) | dict(title=self.text() or "")
                for cve_id in dim_cve_ids
            ],
            schemas.DIM_SOURCE: [
                dict(source_id=source_id, source_name=name)
                for source_id, name in sources.items()
            ],
            schemas.DIM_VENDOR: [
                dict(vendor_id=vendor_id, vendor_name=name)
                for vendor_id, name in enumerate(vendors, 3)
            ],
            schemas.DIM_PRODUCTS: [
                dict(
                    product_id=product_id,
                    vendor_id=self.skewed(vendor_ids),
                    product_name=self.choice(PRODUCTS[:4]),
                )
                for product_id in range(1, 31)
            ],
            schemas.FACTS: [make_fact(i) for i in range(260)],
            schemas.BRIDGE: [
                dict(
                    bridge_id=bridge_id,
                    cve_id=self.skewed(referenced_cve_ids[3:]),
                    product_id=self.skewed(range(3, 34)),
                )
                for bridge_id in range(150)
            ],
        }

    def staged_gold(self):
        def maybe_corrupt(spec, row):
            column = self.choice(list(spec.required))
            long_text = (
                "é" * self.choice([10, 11, 20, 21, 51, 101, 256])
                if spec.required[column] == "string"
                else None
            )
            return self.sometimes(row, row | {column: self.choice([None, long_text])})

        staged_rows = [
            maybe_corrupt(spec, row) | dict(table_name=f"staged_{spec.name}")
            for spec, rows in self.gold().items()
            for row in rows + self.choices(rows, k=len(rows) // 2)
        ]
        self.shuffle(staged_rows)
        unknown_table_rows = [
            staged_rows[0] | dict(table_name=name)
            for name in ("", "dim_cve", "Staged_dim_cve", "no_twin")
        ]
        return [
            row | dict(row_id=3 * i)
            for i, row in enumerate(staged_rows + unknown_table_rows)
        ]

    def id_list(self):
        def make_row():
            cve_id = self.skewed(CVE_IDS[::-1] + EDGE_CASE_IDS)
            url = self.sometimes(
                f"{SITE}/vuln/detail/{cve_id}",
                self.choice([None, f"{SITE}/x/{CVE_IDS[0]}//", "/"]),
            )
            return dict(
                cve_id=self.sometimes(cve_id),
                published=self.sometimes("2020-01-01"),
                url=url,
            )

        return [make_row() for _ in range(200)]

    def pages(self):
        def make_page(fetch_id):
            is_search = fetch_id % 8 == 0
            cve_id = self.skewed(CVE_IDS[:59:-1])
            return dict(
                fetch_id=fetch_id,
                fetched_at=RUN_TIME,
                http_status=self.sometimes(200, self.choice([None, 399, 400])),
                url=f"{SITE}/search" if is_search else f"{SITE}/vuln/detail/{cve_id}",
                page_kind="search" if is_search else "detail",
                html=self.sometimes(
                    self.search_page() if is_search else self.detail_page(cve_id),
                    self.choice([None, ""]),
                ),
            )

        return [make_page(fetch_id) for fetch_id in range(240)]

    def search_page(self):
        def render_result():
            cve_id = self.choice(CVE_IDS[60:])
            link = self.sometimes(
                f"<a href='/vuln/detail/{cve_id}'> {cve_id[:4]}<b>{cve_id[4:]}</b></a>",
                "<a>x</a>",
            )
            heading = self.sometimes(
                f"<h5>{link}</h5>",
                self.choice(["", "<h5></h5>", '<h5><a href="/x"> </a></h5>']),
            )
            return f'<div class="row align-items-start mb-4{self.sometimes("", " wide")}"><div>{heading}</div></div>'

        return f"{render_result()}<DIV id=searchResults>{''.join(render_result() for _ in range(9))}</DIV>{render_result()}"

    def contact(self):
        valid_cfemail = obfuscate_email(
            self.choice([PRIMARY_SOURCE, " é@b.example "]), self.randrange(256)
        )
        cfemail = self.sometimes(valid_cfemail, self.choice(["", "abc", "zz", "5a"]))
        return self.choice(
            [
                f'<span data-cfemail="{cfemail.upper()}" class="x __cf_email__">[address&#160;hidden]</span>',
                f'<a href="/guard" class="__cf_email__" data-cfemail="{cfemail}">hidden</a>'
                '<a href="mailto:late@c.example">x</a>',
                '<a name="top">top</a><a href="MAILTO: lab&#64;b.example ">write</a>',
                " some <i>body</i> ",
                "",
            ]
        )

    def detail_page(self, cve_id):
        def render_bold(text):
            return self.sometimes(
                f"<button><b> {text} </b></button>", self.choice(["", "<b></b>"])
            )

        def render_row(*cells):
            return f"<tr>{''.join(f'<td>{cell}</td>' for cell in cells[: self.sometimes(9, 2)])}</tr>"

        def render_cvss_row():
            vector_input = f'<input title="a>b" value=" {self.vector()} "/> copy'
            vector = self.choice([vector_input, "<input>x", "<code>AV:N</code>", ""])
            score = render_bold("7.5")
            version = self.sometimes(self.choice(VERSIONS), "")
            return render_row(
                score,
                version,
                "HIGH",
                vector,
                render_bold("1"),
                render_bold("2"),
                self.contact(),
            )

        def render_product_row():
            return render_row(
                "1",
                *(
                    self.sometimes(escape(self.choice(names)), "")
                    for names in (VENDORS, PRODUCTS[:6])
                ),
            )

        def render_field(label, value):
            caption = f'<p class="muted {self.choice(["mb-1", "mb-1", "mb-2", "mb-2", "mb-10"])}">{label} :</p>'
            return f'<div class="col-lg-3">{caption}<h6 class="text-truncate">{value}</h6></div>'

        def render_card(content):
            return f'<div class="card"><div class="p-3 card-body">{content}</div></div>'

        description = f"A VULNERABILITY <em>in</em> {escape(self.text() or '')} &hellip; 1 < 2 &amp;&nbsp;more<br>text"
        products_table = f'<table class="table-nowrap"><tbody>{"".join(render_product_row() for _ in range(4))}</tbody></table>'
        warning = self.sometimes(
            "", '<p class="text-warning">No affected product found</p>'
        )
        headers = "<thead><tr><th>Score</th><th> Vector </th></tr></thead>"
        sections = [
            '<!-- <h5 class="fs-36 mb-1">CVE-0</h5> --> <script>"<h5 class=\'fs-36 mb-1\'>CVE-1</h5>"</script>',
            '<h5 class="mb-1 fs-36">CVE-2</h5>'
            f'<h5 class=" fs-36  mb-1">\n{self.sometimes(cve_id, self.choice(CVE_IDS))}</h5>',
            f'<h5 class="text mt-2">{escape(self.text() or "")}</h5></span>',
            render_card(
                f'<p class="card-text">Short vulnerability</p><p class="card-text">{description} too late</p>'
            ),
            render_card(f'<p class="card-text">{description}'),
            render_field("Date Modified", "early")
            + render_field("Published", self.choice(VALID_DATES)),
            render_field("Last Modified", self.date_text())
            + render_field("Remotely Exploit", self.choice(FLAGS)),
            render_field("Source", self.contact()),
            f'<div class="alert alert-dark">Under <strong>{self.choice(CATEGORIES)}</strong></div>',
            render_card(
                render_card("<h5>Other</h5>")
                + self.sometimes("<h5>All Affected Products</h5>", "")
                + warning
                + products_table
            ),
            f'<table class="table-borderless"><thead><tr><th>Score</th></tr></thead>{render_cvss_row()}</table>',
            f'<table class="table table-borderless">{headers}{"".join(render_cvss_row() for _ in range(3))}</table>',
        ]
        return "<!DOCTYPE html><body>" + "".join(
            section for section in sections if self.random() < 0.93
        )

    def feed(self):
        def make_item():
            fields = dict(
                id=self.skewed(CVE_IDS[:40] + EDGE_CASE_IDS),
                published=self.choice([*VALID_DATES[-3:], "soon", None]),
                lastModified=self.choice(["2024-01-01", 20240101]),
                sourceIdentifier=self.choice(SOURCES),
            )
            return self.sometimes(
                {
                    "cve": {
                        key: value
                        for key, value in fields.items()
                        if self.random() < 0.9
                    }
                },
                fields,
            )

        items = [make_item() for _ in range(6)]
        parseable_feeds = [
            {"vulnerabilities": items},
            [*items, 5, None],
            items[0],
            [{"id": CVE_IDS[150]}],
        ]
        feed = self.choice([*parseable_feeds, [], {"a": 1}, 7])
        valid_archive = create_zip_archive(
            {"readme.txt": "x", "feed.json": json.dumps(feed), "later.json": "[]"}
        )
        return self.sometimes(
            valid_archive,
            self.choice(
                [
                    valid_archive[:60],
                    create_zip_archive({"a.txt": "[]"}),
                    create_zip_archive({"a.json": b"\xff"}),
                    b"",
                ]
            ),
        )

    def backup(self):
        header = self.sample(schemas.RECORD_FIELDS, self.choice([9, 11, 11]))
        buffer = io.StringIO()
        writer = csv.writer(buffer)
        writer.writerow(
            [
                self.choice([name, "source"]) if name == "source_identifier" else name
                for name in header
            ]
        )
        for _ in range(12):
            record = self.record(self.skewed(CVE_IDS[100:40:-1] + EDGE_CASE_IDS))
            fields = [*(record[name] for name in header), "extra"]
            writer.writerow(fields[: self.sometimes(len(header), self.randrange(13))])
        return self.sometimes(
            buffer.getvalue().encode(), self.choice([b"", b"cve_id\r\nCVE-9\xff\r\n"])
        )

    def files(self):
        years = [2001, 2002, 2010, 2025, 2026]
        contents = {
            f"feed-{self.choice(years)}-{i}.json.zip": self.feed() for i in range(60)
        }
        contents |= {f"backup-{i}.csv": self.backup() for i in range(12)}
        contents |= {"notes.csv": self.backup(), "feed-20x0-1.json.zip": self.feed()}
        return [
            dict(file_name=name, modified_at=RUN_TIME, file_bytes=content)
            for name, content in contents.items()
        ]
